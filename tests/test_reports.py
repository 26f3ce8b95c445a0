"""Test report edge cases against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from playmart.operators.ordered import detect_hot_groups
from playmart.operators.plays import find_listens
from playmart.operators.responses import extract_search_items
from playmart.reports import behaviour, music
from playmart.reports.quality import audit_keys
from playmart.streaming.activity import merge_sessions, drop_stopped_starts
from tests.support import (
    at,
    make_event,
    get_executed_plan,
    make_input_df,
    make_df_from_columns,
    collect_tuples,
)


def test_audit_counts_duplicate_unused_and_orphan_keys(spark):
    facts = make_df_from_columns(
        spark,
        user_dim_id=[1, 1, 2, 7, 7, None],
        track_dim_id=[5, 5, 5, 5, 9, 6],
        play_start_date_dim_id=[20241231, 20241231, 20241231, 20241232, None, None],
    )
    users = make_df_from_columns(spark, user_dim_id=[1, 1, 1, 2, 3, None, None])
    tracks = make_df_from_columns(spark, track_dim_id=[5, 5, 6, 6, None])
    assert sorted(
        collect_tuples(
            audit_keys(
                facts,
                users,
                tracks,
                make_df_from_columns(spark, date_dim_id=[20241230, 20241231]),
            )
        )
    ) == [
        ("dim_dates", 2, 0, 1, 6, 2, 1),
        ("dim_tracks", 5, 2, 0, 6, 0, 1),
        ("dim_users", 7, 1, 1, 6, 1, 2),
    ]


def test_gap_of_exactly_30_minutes_continues_session(spark):
    times = ["10:00", "10:05", "10:35", "10:40", "11:10:00.000001", "11:11"]
    events = make_input_df(
        spark,
        "user_events",
        [make_event(name, time) for name, time in zip(["play", "stop"] * 3, times)],
    )
    assert sorted(collect_tuples(behaviour.sessionize_events(events))) == [
        ("u", 1, at("10:00"), at("10:40"), 2, 1, 600_000),
        ("u", 2, at("11:10:00.000001"), at("11:11"), 1, 1, 60_000),
    ]
    partial_sessions = events.selectExpr(
        "user_id",
        "event_ts AS first_ts",
        "event_ts AS last_ts",
        "1 AS events",
        "0 AS plays",
    )
    assert sorted(collect_tuples(merge_sessions(partial_sessions))) == [
        ("u", at("10:00"), at("10:40"), 4, 0),
        ("u", at("11:10:00.000001"), at("11:11"), 2, 0),
    ]


def test_identical_intervals_merge_into_one_session_without_preaggregation(spark):
    times = [at("08:00"), *[at("10:00")] * 3]
    ones = [1] * 4
    sessions = merge_sessions(
        make_df_from_columns(
            spark,
            user_id=["u"] * 4,
            first_ts=times,
            last_ts=times,
            events=ones,
            plays=ones,
        )
    )
    assert sorted(collect_tuples(sessions.select("first_ts", "events"))) == [
        (at("08:00"), 1),
        (at("10:00"), 3),
    ]
    assert "HashAggregate" not in get_executed_plan(sessions).rpartition("Window")[2]


def test_hot_user_sessions_merge_across_slice_boundaries(spark, tiny_tasks):
    times = [at(f"{hour}:{minute:02}") for hour in (10, 12) for minute in range(60)] * 2
    ones = [1] * len(times)
    partial_sessions = make_df_from_columns(
        spark,
        user_id=["u"] * len(times),
        first_ts=times,
        last_ts=times,
        events=ones,
        plays=ones,
    )
    assert detect_hot_groups(partial_sessions, "user_id").is_hot is not None
    assert sorted(collect_tuples(merge_sessions(partial_sessions))) == [
        ("u", at("10:00"), at("10:59"), 120, 120),
        ("u", at("12:00"), at("12:59"), 120, 120),
    ]


def test_stop_matches_start_within_inclusive_one_hour_window(spark):
    stop_times = {
        "early": "09:59:59.999999",
        "at once": "10:00",
        "in time": "11:00",
        "late": "11:00:00.000001",
    }
    rows = [make_event("play", "10:00", track=track) for track in stop_times]
    rows += [
        make_event("stop", time, track=track) for track, time in stop_times.items()
    ]
    events = make_input_df(spark, "user_events", rows)
    flagged_events = events.selectExpr(
        "user_id", "track_id", "event_ts", "event_name = 'play' AS is_start"
    )
    assert {
        row.track_id
        for row in drop_stopped_starts(flagged_events).filter("is_start").collect()
    } == {"early", "late"}


def test_burst_window_excludes_play_at_exactly_one_hour(spark):
    last_times = {"inside": "10:59:59.999999", "outside": "11:00"}
    rows = [
        make_event("play", time, user)
        for user, last_time in last_times.items()
        for time in ("10:00", "10:30", last_time)
    ]
    bursts = behaviour.find_repeat_play_bursts(
        make_input_df(spark, "user_events", rows), burst=3
    )
    assert collect_tuples(
        bursts.select("user_id", "max_burst", "burst_ts", "track_share")
    ) == [("inside", 3, at("10:00"), 0.5)]


def test_previous_position_is_null_after_week_off_chart(spark):
    plays_by_day = {
        "2024-12-02": "aab",
        "2024-12-15": "abb",
        "2024-12-16": "b",
        "2024-12-23": "abb",
    }
    rows = [
        make_event("play", day, f"u{n}", track)
        for day, tracks in plays_by_day.items()
        for n, track in enumerate(tracks)
    ]
    chart = music.build_weekly_chart(
        make_input_df(spark, "user_events", rows),
        make_input_df(spark, "track_catalog", []),
    )
    cols = [
        "week_start",
        "position",
        "previous_position",
        "weeks_on_chart",
        "peak_position",
    ]
    assert sorted(collect_tuples(chart.filter("track_id = 'a'").select(cols))) == [
        (date(2024, 12, 2), 1, None, 1, 1),
        (date(2024, 12, 9), 2, 1, 2, 1),
        (date(2024, 12, 23), 2, None, 3, 1),
    ]


def test_age_increments_on_1_march_for_leap_day_birthdate(spark):
    minutes_by_day = {"2026-02-28": 1, "2026-03-01": 2}
    rows = [make_event("play", f"{day}T10:00") for day in minutes_by_day]
    rows += [
        make_event("stop", f"{day}T10:0{minutes}")
        for day, minutes in minutes_by_day.items()
    ]
    catalog = make_input_df(
        spark,
        "track_catalog",
        [{"row_index": 0, "track_id": "t", "track_genre": "folk"}],
    )
    profiles = make_input_df(
        spark, "user_profiles", [{"user_id": "u", "birthdate": date(1996, 2, 29)}]
    )
    actual = music.compute_genre_demographics(
        find_listens(make_input_df(spark, "user_events", rows)), catalog, profiles
    )
    assert dict(collect_tuples(actual.select("age_decade", "listen_ms"))) == {
        20: 60_000,
        30: 120_000,
    }


def test_search_items_preserve_arbitrary_precision_numbers(spark):
    # Synthetic API response.
    items = [
        '{"id": 1e400, "name": "a \\" 1e400, \\\\", "plays": ['
        + "123456789" * 5
        + ", -2.5E-999, 7]}",
        '{"id": "x", "name": "'
        + "\\n" * 20_000
        + '", "share": 0.12345678901234567890123456789012345678901234}',
        "1e400",
    ]
    body = (
        '{"total": 3, "tracks": {"items": ['
        + ", ".join(items)
        + '], "next": "page: 2e5"}}'
    )
    response = {
        "request_id": 1,
        "page_no": 1,
        "status": 200,
        "content_type": "application/json",
        "body": body,
    }
    requests = make_input_df(
        spark, "api_requests", [{"request_id": 1, "endpoint": "search"}]
    )
    actual = (
        extract_search_items(
            requests, make_input_df(spark, "api_responses", [response])
        )
        .orderBy("position")
        .collect()
    )
    assert [row.item_id for row in actual] == [None, "x", None]
    decode_lossless = json.JSONDecoder(parse_float=Decimal).decode
    assert [decode_lossless(row.item_json) for row in actual] == list(
        map(decode_lossless, items)
    )
