"""Synthetic data has no fixed expected values, so these tests check its invariants and reproducibility."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, date, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import lit, reverse, spark_partition_id

from playmart.operators.synthetic import (
    sample_daily_active_users,
    build_daily_events,
    sample_tracklists,
    generate_entity_ids,
    generate_profiles,
    build_window_events,
    with_time_bounds,
)
from playmart.queries import synthetic as queries
from playmart.queries.trial import RUN_DATE
from playmart.schemas import EVENT_SCHEMA, INPUT_SCHEMAS
from playmart.sources.inputs import read_input
from tests.awkward import make_edge_case_tables
from tests.support import (
    at,
    to_multiset,
    run_reference_sql,
    make_input_df,
    collect_tuples,
)

GENERATED_ID_PATTERN = re.compile("[0-9a-f]{22}")


def get_track_pool(record: dict) -> set[str]:
    return set(record["track_ids"] or []) - {None}


def group_rows_by(rows: list, key: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.event_ts.astimezone(UTC)):
        groups[row[key]].append(row)
    return groups


def assert_plausible_listening_events(
    events: list, start, end, max_events: int | None, pool: set[str]
) -> None:
    previous_ts, gap_bounds = start, (0, 600)
    for index, row in enumerate(events):
        event_ts = row.event_ts.astimezone(UTC)
        is_play = index % 2 == 0
        assert (
            None not in row
            and re.fullmatch("[0-9a-f]{64}", row.event_id)
            and IPv4Address(row.ipv4)
        )
        assert row.event_name == ("play" if is_play else "stop")
        assert is_play or row.track_id == events[index - 1].track_id
        assert (
            row.track_id in pool
            if pool
            else GENERATED_ID_PATTERN.fullmatch(row.track_id)
        )
        assert (
            gap_bounds[0] <= (event_ts - previous_ts).total_seconds() <= gap_bounds[1]
            and event_ts < end
        )
        previous_ts = event_ts
        gap_bounds = (10, 750) if is_play else (60, 1200)
    effective_limit = (
        float("inf") if max_events is None else max(max_events // 2 * 2, 0)
    )
    assert len(events) == effective_limit or (
        len(events) < effective_limit
        and (end - previous_ts).total_seconds() <= gap_bounds[1]
    )
    assert len({(row.user_id, row.ipv4, row.user_agent) for row in events}) <= 1
    assert len({row.track_id for row in events}) <= 30


def test_generated_ids_are_hexadecimal_and_unique(spark):
    rows = (
        generate_entity_ids(spark, "user", 300)
        .union(generate_entity_ids(spark, "track", 200))
        .collect()
    )
    assert (
        len(
            {
                row.entity_id
                for row in rows
                if GENERATED_ID_PATTERN.fullmatch(row.entity_id)
            }
        )
        == len(rows)
        == 500
    )


def test_bootstrap_stores_one_fact_per_play_and_catalog_entry(
    spark, large_sample_dir, awkward_dir
):
    for data_dir, has_pool in ((large_sample_dir, True), (awkward_dir, False)):
        catalog_counts = Counter(
            track
            for (track,) in run_reference_sql(
                data_dir, "SELECT track_id FROM track_catalog"
            )
        )
        rows, plays_by_user = (
            queries.bootstrap_warehouse(spark, data_dir).collect(),
            Counter(),
        )
        for row in rows:
            assert (
                None not in row
                and bool(row.pool_size)
                == bool(catalog_counts[row.track_id])
                == has_pool
            )
            assert [row.facts, row.fact_ms] == [
                log_total * catalog_counts[row.track_id]
                for log_total in (row.plays, row.play_ms)
            ]
            plays_by_user[row.name, row.user_id, row.user_dim_id] += row.plays
        assert 848 <= len(plays_by_user) <= 1152 and set(plays_by_user.values()) <= set(
            range(44, 51)
        )
        assert max(Counter(row.user_id for row in rows).values()) <= 30
        assert sorted(plays_by_user) == sorted(plays_by_user, key=lambda user: user[2])


def test_profiles_are_complete_and_varied(spark, large_sample_dir):
    profiles = queries.synth_user_profiles(spark, large_sample_dir)
    rows = profiles.collect()
    expected_count = read_input(spark, large_sample_dir, "user_profiles").count()
    assert profiles.schema.toNullable() == INPUT_SCHEMAS["user_profiles"]
    assert len({row.user_id for row in rows}) == len(rows) == expected_count
    assert all(
        all(row)
        and GENERATED_ID_PATTERN.fullmatch(row.user_id)
        and re.fullmatch("[^@]+@[^@]+", row.mail)
        for row in rows
    )
    assert all(date(1909, 1, 1) <= row.birthdate < date(2025, 1, 1) for row in rows)
    assert (
        abs(sum(row.sex == "F" for row in rows) - expected_count / 2)
        < 2.5 * expected_count**0.5
    )
    assert all(len(set(values)) > 1 for values in zip(*rows))


def test_profiles_depend_only_on_the_seed(spark):
    assert to_multiset(generate_profiles(spark, 50)) < to_multiset(
        generate_profiles(spark, 70)
    )
    assert not to_multiset(
        generate_profiles(spark, 50).select("user_id")
    ) & to_multiset(generate_profiles(spark, 50, 1).select("user_id"))
    assert generate_profiles(spark, 0).isEmpty()
    with pytest.raises(ValueError):
        generate_profiles(spark, -1)


def test_tracklists_respect_their_bounds_and_pools(spark, awkward_dir):
    tracklists_by_window = {
        row.window_id: row
        for row in queries.user_tracklists(spark, awkward_dir).collect()
    }
    assert {row.status for row in tracklists_by_window.values()} == {
        "ok",
        "bad_bounds",
        "pool_too_small",
    }
    for window in make_edge_case_tables()["synth_windows"]:
        row, pool, min_tracks, max_tracks = (
            tracklists_by_window[window["window_id"]],
            get_track_pool(window),
            window["min_tracks"],
            window["max_tracks"],
        )
        assert row.pool_size == len(pool)
        if None in (min_tracks, max_tracks) or not 0 <= min_tracks <= max_tracks:
            assert (row.status, row.tracklist) == ("bad_bounds", None)
        elif 0 < len(pool) < min_tracks:
            assert (row.status, row.tracklist) == ("pool_too_small", None)
        else:
            assert (
                row.status == "ok"
                and min_tracks
                <= len(set(row.tracklist))
                == len(row.tracklist)
                <= max_tracks
            )
            assert (
                set(row.tracklist) <= pool
                if pool
                else all(map(GENERATED_ID_PATTERN.fullmatch, row.tracklist))
            )


def test_tracklist_sizes_and_tracks_are_sampled_uniformly(spark):
    windows = spark.range(6000).selectExpr(
        "id AS window_id",
        "2 AS min_tracks",
        "9 AS max_tracks",
        "array('a', 'a', 'b', 'c', 'd') AS track_ids",
    )
    tracklists = [row.tracklist for row in sample_tracklists(windows).collect()]
    assert Counter(map(len, tracklists)) == pytest.approx(
        dict.fromkeys((2, 3, 4), 2000), abs=180
    )
    assert Counter(track for tracks in tracklists for track in tracks) == pytest.approx(
        dict.fromkeys("abcd", 4500), abs=170
    )


def test_each_window_has_plausible_listening_events(spark, awkward_dir):
    rows = queries.synth_clickstream(spark, awkward_dir).collect()
    assert len({row.event_id for row in rows}) == len(rows) > 1000
    bounds = {
        window_id: rest
        for window_id, *rest in collect_tuples(
            queries.parse_time_bounds(spark, awkward_dir)
        )
    }
    events_by_window = group_rows_by(rows, "window_id")
    for window in make_edge_case_tables()["synth_windows"]:
        events, (start, end, status) = (
            events_by_window[window["window_id"]],
            bounds[window["window_id"]],
        )
        if status != "ok":
            assert not events
            continue
        assert_plausible_listening_events(
            events, start, end, window["max_events"], get_track_pool(window)
        )
        assert [row.event_no for row in events] == list(range(1, len(events) + 1))
        for user_id in {row.user_id for row in events}:
            assert (
                user_id == window["user_id"]
                if window["user_id"]
                else GENERATED_ID_PATTERN.fullmatch(user_id)
            )


def test_long_window_is_fully_generated_across_multiple_partitions(spark):
    window = {
        "window_id": 1,
        "start_dt": "2024-01-01",
        "end_dt": "2024-04-01",
        "track_ids": ["a", "b"],
    }
    events = build_window_events(
        with_time_bounds(make_input_df(spark, "synth_windows", [window]))
    )
    rows = group_rows_by(
        events.withColumn("task", spark_partition_id()).collect(), "window_id"
    )[1]
    assert_plausible_listening_events(
        rows, at("2024-01-01"), at("2024-04-01"), None, {"a", "b"}
    )
    assert len({row.task for row in rows}) > 1


def test_generated_day_has_plausible_events_for_each_active_user(spark, awkward_dir):
    events = queries.generate_event_day(spark, awkward_dir)
    assert events.columns == [
        *EVENT_SCHEMA.names,
        "event_year",
        "event_month",
        "event_day",
    ]
    events_by_user = group_rows_by(events.collect(), "user_id")
    active_users = queries.sample_active_users(spark, awkward_dir).collect()
    assert active_users and set(events_by_user) == {
        user.user_id for user in active_users
    }
    for user in active_users:
        assert_plausible_listening_events(
            events_by_user[user.user_id],
            at("00:00"),
            at("2025-01-01"),
            100,
            get_track_pool(user),
        )


def test_day_in_generated_week_matches_single_day_run(spark, awkward_dir):
    week_events = queries.generate_event_week(spark, awkward_dir)
    assert set(collect_tuples(week_events.select("event_day"))) == {
        (day,) for day in range(25, 32)
    }
    assert set(to_multiset(week_events.select("event_id")).values()) == {1}
    assert to_multiset(week_events.filter("event_day = 31")) == to_multiset(
        queries.generate_event_day(spark, awkward_dir)
    )


def test_ten_percent_of_users_are_sampled_independently_each_day(spark):
    users = spark.range(20_000).selectExpr(
        "string(id) AS user_id", "array('a') AS track_ids"
    )
    days = (RUN_DATE, RUN_DATE + timedelta(days=1))
    active_today, active_tomorrow = (
        set(
            collect_tuples(sample_daily_active_users(users, day, day).select("user_id"))
        )
        for day in days
    )
    assert abs(len(active_today) - 2000) < 212
    assert abs(len(active_today & active_tomorrow) - 200) < 71


def test_daily_events_are_deterministic_regardless_of_user_and_pool_order(spark):
    pool = [f"t{index}" for index in range(40)]
    users = make_input_df(
        spark,
        "user_pools",
        [{"user_id": user_id, "track_ids": pool} for user_id in "abcde"],
    )
    users = users.withColumn("day", lit(RUN_DATE))
    reordered = users.repartition(3).withColumn("track_ids", reverse("track_ids"))
    events = to_multiset(build_daily_events(users, max_events=3))
    assert events.total() == 10
    assert to_multiset(build_daily_events(reordered, max_events=3)) == events
    assert not to_multiset(build_daily_events(users, max_events=3, seed=1)) & events
