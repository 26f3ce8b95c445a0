"""Tests for pairing events into plays and building play facts."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from playmart.operators.plays import find_cross_midnight_plays, pair_plays, play_facts
from tests.support import (
    at,
    to_multiset,
    make_event,
    make_input_df,
    make_df_from_columns,
    collect_tuples,
)

CASES = {
    "pair": ("play 10:00, stop 10:03", [("10:00", 180_000)]),
    "replay": (
        "play 10:00, stop 10:01, play 10:05, stop 10:07",
        [("10:00", 60_000), ("10:05", 120_000)],
    ),
    "unfinished": ("play 10:00", [("10:00", 0)]),
    "double play": (
        "play 10:00, play 10:01, stop 10:03",
        [("10:00", 0), ("10:01", 120_000)],
    ),
    "orphan stop": ("stop 10:00", [(None, None)]),
    "double stop": (
        "play 10:00, stop 10:01, stop 10:04",
        [("10:00", 60_000), ("10:01", 180_000)],
    ),
    "redelivered stop": (
        "play 10:00, stop 10:01, stop 10:01",
        [("10:00", 60_000), ("10:01", 0)],
    ),
    "other name": (
        "play 10:00, pause 10:01, stop 10:03",
        [("10:00", 0), ("10:01", 120_000)],
    ),
    "other name alone": ("pause 10:00", [(None, 0)]),
    "under a millisecond": (
        "play 10:00:00.0009, stop 10:00:00.0011",
        [("10:00:00.0009", 1)],
    ),
    "equal times": ("stop 10:00, play 10:00", [("10:00", 0)]),
    "across midnight": (
        "play 23:59, stop 2025-01-01T00:01",
        [("23:59", 0), (None, None)],
    ),
    "before 1970": (
        "play 1969-12-31T23:59:58.9995, stop 1969-12-31T23:59:59",
        [("1969-12-31T23:59:58.9995", 1)],
    ),
}


@pytest.fixture(scope="module")
def case_events(spark):
    rows = [
        make_event(*spec.split(), user=case)
        for case, (event_specs, _) in CASES.items()
        for spec in event_specs.split(", ")
    ]
    return make_input_df(
        spark, "user_events", rows + [make_event("stop", None, user="pair")]
    )


@pytest.fixture(scope="module")
def case_plays(case_events):
    return collect_tuples(
        pair_plays(case_events).select("user_id", "play_start_ts", "play_duration_ms")
    )


@pytest.mark.parametrize("case", CASES)
def test_pairing(case_plays, case):
    actual = Counter((start, ms) for user, start, ms in case_plays if user == case)
    assert actual == Counter((start and at(start), ms) for start, ms in CASES[case][1])


def test_finds_cross_midnight_play(case_events):
    assert collect_tuples(find_cross_midnight_plays(case_events)) == [
        (
            "across midnight",
            "t",
            at("23:59"),
            at("2025-01-01T00:01"),
            60_000,
            60_000,
            120_000,
        )
    ]


def test_facts_keep_unknown_users_drop_unknown_tracks_and_fan_out_on_duplicate_tracks(
    spark,
):
    plays = [(user, "once") for user in ("known", "stranger", None)]
    plays += [("known", track) for track in ("twice", "unlisted", None)]
    events = make_input_df(
        spark,
        "user_events",
        [make_event("play", "10:00", user, track) for user, track in plays],
    )
    users = make_df_from_columns(spark, user_id=["known"], user_dim_id=[7])
    tracks = make_df_from_columns(
        spark, track_id=["once", "twice", "twice"], track_dim_id=[1, 2, 3]
    )
    expected_keys = [(7, 1), (None, 1), (None, 1), (7, 2), (7, 3)]
    assert to_multiset(play_facts(events, users, tracks)) == Counter(
        (date(2024, 12, 31), *key, 0, 20241231) for key in expected_keys
    )
