"""Compare approximate query results with exact reference results."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmart.models import graphs
from playmart.models.sound import find_audio_neighbours
from playmart.queries import audience, similarity
from playmart.queries.behaviour import TRACK_TRANSITIONS_SQL
from playmart.queries.sql_terms import CREDITS_CTE, LISTENS_CTE, STARTS_CTE, TRACKS_CTE
from playmart.reports.sketches import (
    HEAVY_HITTER_FIELDS,
    build_daily_audience_sketches,
    estimate_genre_overlaps,
    find_heavy_hitters,
    estimate_period_audiences,
)
from playmart.schemas import SOUND_FEATURES
from playmart.session import session_settings
from playmart.sources.scratch import materialize
from tests.support import (
    at,
    run_reference_sql,
    make_input_df,
    sum_plan_metric,
    collect_tuples,
)


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_unique_listeners_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {STARTS_CTE}, {CREDITS_CTE}
        SELECT artist, period, count(*), count(DISTINCT user_id)
        FROM starts JOIN credits USING (track_id), unnest([strftime(day, '%Y-%m'), 'all']) periods(period)
        GROUP BY ALL"""
    actual = sorted(collect_tuples(audience.approx_unique_listeners(spark, data_dir)))
    expected = sorted(run_reference_sql(data_dir, sql))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        estimate[3] >= 1 and abs(estimate[3] - exact[3]) <= 0.05 * exact[3] + 1
        for estimate, exact in zip(actual, expected)
    )


def test_approx_duration_quantiles_within_tolerance(spark, data_dir):
    sql = f"WITH {LISTENS_CTE}, {TRACKS_CTE} SELECT track_genre, list(ms) FROM listens JOIN tracks USING (track_id) GROUP BY 1"
    durations = {
        genre: np.array(values)
        for genre, values in run_reference_sql(data_dir, sql)
        if genre is not None
    }
    actual = sorted(collect_tuples(audience.approx_duration_quantiles(spark, data_dir)))
    expected = [
        (genre, percentile, len(durations[genre]))
        for genre in sorted(durations)
        for percentile in (10, 25, 50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for genre, percentile, count, estimate in actual:
        assert (durations[genre] < estimate).sum() <= count * (percentile + 1) / 100 + 1
        assert (durations[genre] <= estimate).sum() >= count * (
            percentile - 1
        ) / 100 - 1


def test_approx_heavy_hitters_within_tolerance(spark, data_dir):
    actual = {
        (field, value): rest
        for field, value, *rest in collect_tuples(
            audience.approx_heavy_hitters(spark, data_dir)
        )
    }
    for field in HEAVY_HITTER_FIELDS:
        counts = dict(
            run_reference_sql(
                data_dir,
                f"SELECT {field}, count(*) FROM user_events WHERE {field} NOT NULL GROUP BY 1",
            )
        )
        total = sum(counts.values())
        assert all(
            (field, value) in actual
            for value, count in counts.items()
            if count >= 0.005 * total
        )
        for (_, value), (estimate, reported_total) in filter(
            lambda item: item[0][0] == field, actual.items()
        ):
            assert reported_total == total and counts[value] >= 0.004 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_approx_audience_overlap_within_tolerance(spark, data_dir):
    sql = f"WITH {STARTS_CTE} SELECT track_genre, list(user_id) FROM starts JOIN track_catalog USING (track_id) GROUP BY 1"
    users_by_genre = {
        genre: set(user_ids)
        for genre, user_ids in run_reference_sql(data_dir, sql)
        if genre is not None
    }
    actual = sorted(collect_tuples(audience.approx_audience_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(users_by_genre), 2))
    for a, b, union_size, intersection_size in actual:
        expected = (
            len(users_by_genre[a] | users_by_genre[b]),
            len(users_by_genre[a] & users_by_genre[b]),
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=0.08 * expected[0] + 1
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    events_df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, 'shop', string(id % 200000)) AS user_id",
        "if(id < 150000, 'a', 'b') AS track_id",
        "string(NULL) AS ipv4",
        "'play' AS event_name",
    )
    events_df = events_df.withColumn("event_ts", lit(at("10:00")))
    catalog_rows = [
        {"row_index": 0, "track_id": name, "artists": "Ann", "track_genre": name}
        for name in "ab"
    ]
    catalog_df = make_input_df(spark, "track_catalog", catalog_rows)
    assert estimate_period_audiences(
        build_daily_audience_sketches(events_df, catalog_df)
    ).first().listeners == pytest.approx(198_001, rel=0.05)
    assert estimate_genre_overlaps(events_df, catalog_df).first()[2:] == pytest.approx(
        (198_001, 99_001), abs=10_000
    )
    assert dict(
        collect_tuples(find_heavy_hitters(events_df).select("value", "events"))
    ) == pytest.approx({"shop": 3000, "a": 150_000, "b": 150_000}, abs=300)


def assert_pagerank(spark, data_dir: str) -> None:
    tracks = [
        row[0]
        for row in run_reference_sql(
            data_dir, f"WITH {STARTS_CTE} SELECT DISTINCT track_id FROM starts"
        )
    ]
    track_index = {track: index for index, track in enumerate(tracks)}
    edges = [
        (track_index[a], track_index[b], weight)
        for a, b, weight, *_ in run_reference_sql(data_dir, TRACK_TRANSITIONS_SQL)
        if a != b
    ]
    source, target, weight = map(np.array, zip(*edges))
    transition_probs = weight / np.bincount(source, weight)[source]
    scores = np.full(len(tracks), 1 / len(tracks))
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] * transition_probs, len(tracks)
        )
        scores = contributions + (1 - contributions.sum()) / len(tracks)

    actual = sorted(
        collect_tuples(similarity.track_pagerank(spark, data_dir)),
        key=lambda row: track_index[row[0]],
    )
    assert [row[1] for row in actual] == np.bincount(
        target, weight, len(tracks)
    ).tolist()
    assert [row[2] for row in actual] == pytest.approx(scores, rel=0.001)
    assert sum(row[2] for row in actual) == pytest.approx(1)


def test_pagerank(spark, data_dir):
    assert_pagerank(spark, data_dir)


def test_pagerank_of_a_graph_too_large_to_broadcast(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_pagerank(spark, sample_dir)


def test_pagerank_limits_total_broadcast_rows_across_iterations(spark, monkeypatch):
    broadcast_row_counts = []

    def measure_and_materialize(df):
        broadcast_row_counts.append(
            sum_plan_metric(df, "numOutputRows", "BroadcastExchange")
        )
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", measure_and_materialize)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 10)
    edges_df = spark.range(3).selectExpr(
        "id AS source", "id + 1 AS target", "1D AS share"
    )
    scores = dict(graphs.pagerank(spark.range(4).toDF("node"), edges_df).collect())
    unnormalized_scores = np.cumsum(0.85 ** np.arange(4))
    assert scores == pytest.approx(
        dict(enumerate(unnormalized_scores / unnormalized_scores.sum())), rel=0.001
    )
    assert 0 < sum(broadcast_row_counts) <= 10


def assert_near_neighbours(
    actual: list[tuple], feature_vectors: dict[str, np.ndarray]
) -> None:
    neighbours = defaultdict(list)
    matrix = np.array(list(feature_vectors.values()))
    correct_count = 0
    for track, rank, neighbour, distance in sorted(actual):
        neighbours[track].append((distance, neighbour))
        assert rank == len(neighbours[track])
        assert distance == pytest.approx(
            np.linalg.norm(feature_vectors[track] - feature_vectors[neighbour])
        )
    k = min(5, len(feature_vectors) - 1)
    for track, vector in feature_vectors.items():
        assert (
            neighbours[track] == sorted(neighbours[track])
            and len({neighbour_id for _, neighbour_id in neighbours[track]} - {track})
            == k
        )
        kth_distance = np.sort(np.linalg.norm(matrix - vector, axis=1))[k]
        correct_count += sum(
            distance <= kth_distance + 1e-9 for distance, _ in neighbours[track]
        )
    assert correct_count >= 0.95 * len(actual)


def test_audio_neighbours_approximate_exact_knn(spark, data_dir):
    rows = run_reference_sql(
        data_dir,
        f"WITH {TRACKS_CTE} SELECT track_id, [{', '.join(SOUND_FEATURES)}] FROM tracks",
    )
    feature_vectors = {
        track: np.array(vector)
        for track, vector in rows
        if all(x is not None and 0 <= x <= 1 for x in vector)
    }
    assert_near_neighbours(
        collect_tuples(similarity.approx_sound_alikes(spark, data_dir)), feature_vectors
    )


@pytest.mark.parametrize("count", [3, 300])
def test_audio_neighbours_with_few_or_identical_tracks(spark, count):
    rng = np.random.default_rng(1)
    feature_vectors = {
        f"t{n}": rng.random(6) if n % 2 else np.full(6, 0.5) for n in range(count)
    }
    rows = [
        {"row_index": 0, "track_id": track, **dict(zip(SOUND_FEATURES, vector))}
        for track, vector in feature_vectors.items()
    ]
    assert_near_neighbours(
        collect_tuples(
            find_audio_neighbours(make_input_df(spark, "track_catalog", rows))
        ),
        feature_vectors,
    )
