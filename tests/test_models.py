"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.functions.times import utc_midnight
from playmart.models.bots import compute_bot_scores
from playmart.models.forecast import (
    predict_churn_risk,
    fit_logistic_regression,
    predict_skip_risk,
)
from playmart.models.sound import predict_genres
from playmart.models.taste import SEGMENT_CENTRES, segment_listeners
from playmart.plans import publish
from playmart.queries import behaviour, learning
from playmart.queries.sql_terms import LISTENS_CTE, STARTS_CTE, TRACKS_CTE
from playmart.queries.trial import CUTOFF
from playmart.sources.inputs import read_catalog, read_events
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    run_reference_sql,
    make_input_df,
    make_df_from_columns,
    collect_tuples,
)


def libraries(data_dir: str, condition: str = "true") -> dict[str, set[str]]:
    sql = f"WITH {STARTS_CTE} SELECT user_id, list(track_id) FROM starts WHERE {condition} GROUP BY 1"
    return defaultdict(
        set, {user: set(tracks) for user, tracks in run_reference_sql(data_dir, sql)}
    )


def metrics(warehouse) -> dict[str, float]:
    return dict(
        collect_tuples(warehouse.read(publish.MODEL_METRICS).select("metric", "value"))
    )


def roc_area(labelled_scores: list[tuple[bool, float]]) -> float:
    positive, negative = (
        np.sort([p for label, p in labelled_scores if label is target])
        for target in (True, False)
    )
    doubled_ranks = np.searchsorted(negative, positive, "left") + np.searchsorted(
        negative, positive, "right"
    )
    return doubled_ranks.sum() / 2 / len(positive) / len(negative)


def assert_recommends_unplayed_tracks(
    rows: list[tuple], history: dict[str, set[str]]
) -> None:
    known_tracks = set().union(*history.values())
    recs = defaultdict(list)
    for user, position, track, score in sorted(rows):
        recs[user].append((track, score))
        assert (
            position == len(recs[user])
            and math.isfinite(score)
            and score <= recs[user][position - 2][1]
        )
    assert set(recs) <= set(history)
    for user, played in history.items():
        assert (
            len(recs[user])
            == len(dict(recs[user]).keys() & (known_tracks - played))
            == min(10, len(known_tracks - played))
        )


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, warehouse):
    rows = collect_tuples(
        publish.publish_recommendations(
            warehouse, read_events(spark, large_sample_dir), CUTOFF
        )
    )
    history = libraries(large_sample_dir, f"day < '{CUTOFF}'")
    held_out = libraries(large_sample_dir, f"day >= '{CUTOFF}'")
    assert_recommends_unplayed_tracks(rows, history)
    listener_counts = Counter(track for tracks in history.values() for track in tracks)
    ranked = sorted(listener_counts, key=lambda track: (-listener_counts[track], track))
    baseline = sum(
        len(set([t for t in ranked if t not in played][:10]) & held_out[user])
        for user, played in history.items()
    )
    hits = sum(track in held_out[user] for user, _, track, _ in rows)
    assert metrics(warehouse) == {"hits": hits, "baseline_hits": baseline}
    assert hits >= 2 * baseline


def test_recommends_remaining_tracks_when_few_are_unplayed(spark, awkward_dir):
    history = libraries(awkward_dir, f"day < '{CUTOFF}'")
    assert_recommends_unplayed_tracks(
        collect_tuples(learning.recommend_tracks(spark, awkward_dir)), history
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_mixes_alternate_favourites_and_new_tracks_of_one_genre(spark, request, data):
    data_dir = request.getfixturevalue(data)
    started = libraries(data_dir)
    genres = dict(
        run_reference_sql(
            data_dir,
            f"WITH {TRACKS_CTE} SELECT track_id, track_genre FROM tracks WHERE track_genre NOT NULL",
        )
    )
    listen_ms = defaultdict(dict)
    mixes = defaultdict(list)
    candidates = set().union(*started.values())
    totals_sql = f"WITH {LISTENS_CTE} SELECT user_id, track_id, sum(ms) FROM listens GROUP BY ALL"
    for user, track, ms in run_reference_sql(data_dir, totals_sql):
        if track in genres:
            listen_ms[user, genres[track]][track] = ms
    for row in learning.personal_mixes(spark, data_dir).orderBy("position").collect():
        mixes[row.user_id, row.genre].append(row)

    assert Counter(user for user, _ in mixes) == {
        u: min(n, 3) for u, n in Counter(user for user, _ in listen_ms).items()
    }
    for (user, genre), rows in mixes.items():
        ms_by_track = listen_ms[user, genre]
        unplayed = (
            {track for track in candidates if genres.get(track) == genre}
            - started[user]
            - set(ms_by_track)
        )
        favourites, new_tracks = (
            [row.track_id for row in rows if row.is_new is flag]
            for flag in (False, True)
        )
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert (
            favourites
            == sorted(ms_by_track, key=lambda track: (-ms_by_track[track], track))[:10]
        )
        assert (
            len(new_tracks) == len(set(new_tracks) & unplayed) == min(10, len(unplayed))
        )
        num_pairs = min(len(favourites), len(new_tracks))
        assert [row.is_new for row in rows[: 2 * num_pairs]] == [
            False,
            True,
        ] * num_pairs


def test_segments_are_compact_and_centroids_are_stored(spark, sample_dir, warehouse):
    events = read_events(spark, sample_dir)
    catalog = read_catalog(spark, sample_dir)
    rows = publish.publish_segments(warehouse, events, catalog).collect()
    sql = f"WITH {STARTS_CTE}, {TRACKS_CTE} SELECT user_id, histogram(track_genre) FROM starts NATURAL JOIN tracks GROUP BY 1"
    counts = {
        user: by_genre
        for user, by_genre in run_reference_sql(sample_dir, sql)
        if by_genre
    }
    assert {row.user_id: row.starts for row in rows} == {
        user: sum(counts[user].values()) for user in counts
    }

    genres = sorted(set().union(*counts.values()))
    vectors = np.array(
        [
            [counts[row.user_id].get(genre, 0) / row.starts for genre in genres]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    stored = sorted(collect_tuples(warehouse.read(SEGMENT_CENTRES)))
    assert [row[:3] for row in stored] == [
        (n, (segments == n).sum(), genre) for n in range(8) for genre in genres
    ]
    assert [row[3] for row in stored] == pytest.approx(centroids.ravel())


def test_nearest_embeddings_share_a_genre(spark, sample_dir):
    embeddings = learning.track_embeddings(spark, sample_dir)
    sql = f"""
        WITH {STARTS_CTE}, {TRACKS_CTE}
        SELECT track_id, count(DISTINCT user_id) AS listeners, track_genre AS genre
        FROM starts LEFT JOIN tracks USING (track_id) GROUP BY ALL HAVING listeners >= 5"""
    assert_matches_sql(embeddings.drop("embedding"), sql, sample_dir)
    genres, vectors = map(
        np.array,
        zip(
            *collect_tuples(
                embeddings.filter("genre IS NOT NULL").select("genre", "embedding")
            )
        ),
    )
    assert vectors.shape[1] == 32 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1
    )
    nearest = (vectors @ vectors.T - 3 * np.eye(len(genres))).argmax(axis=1)
    random_baseline = (
        sum(n * (n - 1) for n in Counter(genres).values())
        / len(genres)
        / (len(genres) - 1)
    )
    assert (genres[nearest] == genres).mean() >= 3 * random_baseline


def test_genre_prediction_accuracy_on_held_out_tracks(
    spark, large_sample_dir, warehouse
):
    rows = publish.publish_genre_predictions(
        warehouse, read_catalog(spark, large_sample_dir)
    ).collect()
    is_correct = [
        row.predicted_genre == row.track_genre for row in rows if row.split == "test"
    ]
    assert metrics(warehouse) == pytest.approx(
        {"test_tracks": len(is_correct), "accuracy": np.mean(is_correct)}
    )
    assert np.mean(is_correct) >= 0.8


def test_predicts_known_genre_for_tracks_with_invalid_features(spark, awkward_dir):
    predictions = learning.classify_track_genre(spark, awkward_dir)
    split_expr = "CASE WHEN track_genre IS NULL THEN 'unlabelled' WHEN row_index % 5 = 0 THEN 'test' ELSE 'train' END"
    sql = f"WITH {TRACKS_CTE} SELECT track_id, {split_expr} AS split, track_genre FROM tracks"
    assert_matches_sql(
        predictions.drop("predicted_genre", "confidence"), sql, awkward_dir
    )
    rows = predictions.collect()
    assert {row.predicted_genre for row in rows} <= {
        row.track_genre for row in rows if row.split == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    ("labelled_row", "expected"), [(1, ("folk", 1.0)), (5, (None, None))]
)
def test_genre_prediction_with_one_or_zero_training_tracks(
    spark, labelled_row, expected
):
    rows = [
        {"row_index": labelled_row, "track_id": "a", "track_genre": "folk"},
        {"row_index": 2, "track_id": "b"},
    ]
    predictions = predict_genres(make_input_df(spark, "track_catalog", rows))
    assert (
        collect_tuples(predictions.select("predicted_genre", "confidence"))
        == [expected] * 2
    )


def test_predicts_churn_without_data_leakage(spark, large_sample_dir, warehouse):
    events = read_events(spark, large_sample_dir)
    predictions = publish.publish_churn_risk(warehouse, events, CUTOFF)
    auc = roc_area(collect_tuples(predictions.select("churned", "churn_probability")))
    assert auc >= 0.8 and metrics(warehouse) == pytest.approx({"roc_area": auc})
    pre_cutoff = predict_churn_risk(
        events.filter(col("event_ts") < utc_midnight(CUTOFF)), CUTOFF
    )
    cols = ["user_id", "churn_probability"]
    assert dict(collect_tuples(pre_cutoff.select(cols))) == pytest.approx(
        dict(collect_tuples(predictions.select(cols))), rel=1e-9
    )


def test_predicts_skips_without_data_leakage(spark, large_sample_dir, warehouse):
    events = read_events(spark, large_sample_dir)
    predictions = publish.publish_skip_risk(warehouse, events, CUTOFF)
    auc = roc_area(collect_tuples(predictions.select("skipped", "skip_probability")))
    assert auc >= 0.65 and metrics(warehouse) == pytest.approx({"roc_area": auc})
    probability_by_listen = {row[:3]: row[4] for row in collect_tuples(predictions)}
    first_day = collect_tuples(
        predict_skip_risk(
            events.filter(col("event_ts") < utc_midnight(CUTOFF + timedelta(days=1))),
            CUTOFF,
        )
    )
    assert first_day
    assert [row[4] for row in first_day] == pytest.approx(
        [probability_by_listen[row[:3]] for row in first_day], rel=1e-9
    )


def test_labels_and_probabilities_on_edge_case_data(spark, awkward_dir):
    churn_sql = f"""
        WITH {STARTS_CTE}
        SELECT user_id, (DATE '{CUTOFF}' - max(day) FILTER (day < '{CUTOFF}'))::INT AS days_idle,
               NOT bool_or(day - DATE '{CUTOFF}' BETWEEN 0 AND 27) AS churned
        FROM starts GROUP BY user_id HAVING days_idle IS NOT NULL"""
    skips_sql = f"""
        WITH {LISTENS_CTE} SELECT user_id, track_id, start_ts, ms < 30000 AS skipped FROM listens WHERE day >= '{CUTOFF}'"""
    for query, sql in (
        (learning.predict_churn, churn_sql),
        (learning.predict_skips, skips_sql),
    ):
        predictions = query(spark, awkward_dir)
        assert_matches_sql(predictions.drop(predictions.columns[-1]), sql, awkward_dir)
        assert all(0 <= row[-1] <= 1 for row in predictions.collect())


def test_flags_bot_accounts_with_reasons(spark):
    # Synthetic accounts: a human listener, a script that loops one track, and a device farm.
    rng, event_ts, rows = random.Random(1), at("08:00"), []
    for i in range(40):
        event_ts += timedelta(seconds=rng.randint(20, 500))
        rows.append(
            make_event("play", event_ts.isoformat(), "person", f"t{i}", ipv4="10.9.9.9")
        )
        rows.append(
            make_event(
                "play", (at("08:00") + timedelta(seconds=31 * i)).isoformat(), "script"
            )
        )
        times = (f"{hour:02}:{i:02}" for hour in range(24))
        rows += [
            make_event("play", time, "farm", f"t{i}", ipv4=f"10.1.0.{i}")
            for time in times
        ]
    profiles = make_input_df(
        spark, "user_profiles", [{"user_id": "person"}, {"user_id": "farm"}]
    )
    scores = {
        row.user_id: row
        for row in compute_bot_scores(
            make_input_df(spark, "user_events", rows), profiles
        ).collect()
    }
    assert (
        scores["person"].bot_score,
        scores["person"].reasons,
        scores["person"].is_suspect,
    ) == (0, "", False)
    assert (
        scores["script"].is_suspect
        and scores["script"].reasons == "regular_timing,one_track,looping,no_profile"
    )
    assert (
        scores["farm"].is_suspect
        and scores["farm"].reasons
        == "never_sleeps,high_volume,many_devices,address_hopping"
    )


def test_every_account_is_scored_and_few_are_flagged(spark, large_sample_dir):
    scores = behaviour.detect_bot_accounts(spark, large_sample_dir)
    accounts_sql = "SELECT DISTINCT user_id FROM user_events WHERE user_id IS NOT NULL"
    assert_matches_sql(
        scores.filter("bot_score BETWEEN 0 AND 1").select("user_id"),
        accounts_sql,
        large_sample_dir,
    )
    assert 0 < scores.selectExpr("avg(int(is_suspect))").first()[0] < 0.03


def test_bot_scores_ignore_duplicates_and_increase_gradually(spark):
    # Synthetic bots that loop one track, with increasing play counts.
    starts = [
        (count, at("08:00") + timedelta(seconds=31 * n))
        for count in (3, 10, 19, 20, 21)
        for n in range(count)
    ]
    rows = [
        make_event("play", event_ts.isoformat(), f"loop{play_count:02}")
        for play_count, event_ts in starts
    ]
    baseline, with_duplicates = (
        sorted(
            collect_tuples(
                compute_bot_scores(
                    make_input_df(spark, "user_events", events),
                    make_input_df(spark, "user_profiles", []),
                )
            )
        )
        for events in (rows, rows + [rows[0]] * 1500)
    )
    assert with_duplicates == baseline
    scores = [row[-3] for row in baseline]
    assert scores == sorted(set(scores)) and scores[4] - scores[2] < 0.03


@pytest.mark.parametrize(
    ("outcomes", "wanted"),
    [
        ([0, 0, 1, 1], [0, 0.15, 0.85, 1]),
        ([1, 1, 0, 0], [1, 0.85, 0.15, 0]),
        ([0, 0, 0, 0], [1 / 6] * 4),
    ],
)
def test_logistic_regression_fits_four_examples(spark, outcomes, wanted):
    examples = make_df_from_columns(spark, x=[1.0, 2.0, 3.0, 4.0], outcome=outcomes)
    predictions = examples.select(
        fit_logistic_regression(examples, "outcome", ["x"])
    ).collect()
    assert [row[0] for row in predictions] == pytest.approx(wanted, abs=0.05)


def test_segmentation_handles_high_cardinality_genres(spark):
    catalog = spark.range(12_000).selectExpr(
        "id AS row_index", "string(id) AS track_id", "string(id) AS track_genre"
    )
    events = catalog.selectExpr(
        "string(row_index % 9) AS user_id",
        "track_id",
        "now() AS event_ts",
        "'play' AS event_name",
    )
    assignments, centroids = segment_listeners(events, catalog, segments=2)
    assert (
        assignments.count() == 9
        and centroids.select("genre").distinct().count() == 12_000
    )
