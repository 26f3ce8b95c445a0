"""Derive plays, listens and fact rows from player events.

The same events are modeled in three ways:

* a *play* is what the fact table stores. Every event belongs to one, even if the event sequence is malformed;
* a *listen* is an interval that a user actually spent on a track, used for reporting;
* a *start* is a deduplicated play event, whether or not a stop followed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, stack, when

from playmart.functions.times import (
    DAY_MS,
    MINUTE_US,
    date_key,
    micros_between,
    ms_of_day,
    utc_date,
)
from playmart.operators.ordered import (
    GroupSpec,
    distinct_within,
    detect_hot_groups,
    with_previous,
)
from playmart.operators.skew import skew_join
from playmart.schemas import FCT_TRACKPLAYS

# Event kinds, in tie-breaking order for equal timestamps.
PLAY, OTHER, STOP = 0, 1, 2

# An inactivity gap longer than this ends a session.
SESSION_GAP_US = 30 * MINUTE_US
# A listen shorter than this is a skip.
SKIP_THRESHOLD_MS = 30_000


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user id, track id and timestamp."""
    return events.filter(
        "user_id IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL"
    )


def detect_hot_users(events: DataFrame) -> GroupSpec:
    """Detect skewed user ids. Callers can pass the result on as ``users`` to avoid sampling again."""
    # Even a hot account is usually small enough once split by track.
    return detect_hot_groups(events, "user_id", then_by="track_id")


def sequence_events(
    events: DataFrame, keep: Sequence[str] = (), users: GroupSpec | None = None
) -> DataFrame:
    """Add each timestamped event's ``kind``, plus the previous timestamp and kind for the same user and track.

    Each row represents ``copies`` identical events. ``keep`` lists extra columns to retain, which also break ties.
    """
    kind = expr(
        f"CASE event_name WHEN 'play' THEN {PLAY} WHEN 'stop' THEN {STOP} ELSE {OTHER} END"
    )
    timestamped = events.filter("event_ts IS NOT NULL").withColumn("kind", kind)
    groups = (users or detect_hot_users(events)).split_by("track_id")
    sequenced = with_previous(timestamped, groups, ["event_ts", "kind", *keep])
    return sequenced.withColumn("event_date", utc_date("event_ts"))


def sequence_daily_events(
    events: DataFrame, keep: Sequence[str] = (), users: GroupSpec | None = None
) -> DataFrame:
    """Like ``sequence_events``, but reset at each UTC day boundary so multi-day and daily runs give the same result."""
    same_day = utc_date("prev_event_ts") == col("event_date")
    same_day_lags = {
        name: when(same_day, col(name)) for name in ("prev_event_ts", "prev_kind")
    }
    return sequence_events(events, keep, users).withColumns(same_day_lags)


def with_play_span(sequenced_events: DataFrame) -> DataFrame:
    """Add the start time of each event's play and the milliseconds the event contributes to its duration."""
    elapsed_ms = "unix_millis(event_ts) - unix_millis(prev_event_ts)"
    return sequenced_events.withColumns(
        {
            "play_start_ts": expr(f"if(kind = {PLAY}, event_ts, prev_event_ts)"),
            "play_duration_ms": expr(f"if(kind = {STOP}, {elapsed_ms}, 0)"),
        }
    )


def pair_plays(events: DataFrame) -> DataFrame:
    """Return one row per play with its date, user, track, start time, duration and event count.

    A play without a stop has duration 0, a stop with no preceding event has a null start and duration, and a
    second stop creates a play starting at the first stop. The aggregation reuses the window's shuffle.
    """
    return (
        with_play_span(sequence_daily_events(events))
        .groupBy("event_date", "user_id", "track_id", "play_start_ts")
        .agg(
            F.sum("play_duration_ms").alias("play_duration_ms"),
            F.sum("copies").alias("events"),
        )
    )


def with_date_key(plays: DataFrame) -> DataFrame:
    """Replace the start timestamp with its date dimension key."""
    key = date_key(utc_date("play_start_ts"))
    return plays.withColumn("play_start_date_dim_id", key).drop("play_start_ts")


def with_user_key(rows: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Replace ``user_id`` with its surrogate key. Unmatched rows are kept with a null key."""
    return skew_join(
        rows, dim_users.select("user_id", "user_dim_id"), "user_id", "left"
    ).drop("user_id")


def with_track_key(rows: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Replace ``track_id`` with its surrogate key, producing one row per listing. Unmatched rows are dropped."""
    return skew_join(
        rows, dim_tracks.select("track_id", "track_dim_id"), "track_id"
    ).drop("track_id")


def play_facts(
    events: DataFrame, dim_users: DataFrame, dim_tracks: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Build play fact rows from events, each tagged with the ``run_date`` of the load that produces it.

    ``extra_cols`` are evaluated on the plays before natural keys are replaced with surrogate keys.
    """
    return (
        pair_plays(events)
        .withColumns(extra_cols)
        .transform(with_date_key)
        .transform(with_user_key, dim_users)
        .transform(with_track_key, dim_tracks)
        .withColumn("play_duration_ms", col("play_duration_ms").cast("int"))
        .select(
            col("event_date").alias("run_date"),
            *FCT_TRACKPLAYS.schema.names,
            *extra_cols,
        )
    )


def find_cross_midnight_plays(events: DataFrame) -> DataFrame:
    """Return plays that stop on the next UTC day, with their duration before and after midnight."""
    play_stop_pairs = sequence_events(filter_complete_events(events)).filter(
        f"kind = {STOP} AND prev_kind = {PLAY}"
    )
    ms_before = DAY_MS - ms_of_day("prev_event_ts")
    ms_after = ms_of_day("event_ts")
    return play_stop_pairs.filter(
        datediff("event_date", utc_date("prev_event_ts")) == 1
    ).select(
        "user_id",
        "track_id",
        col("prev_event_ts").alias("play_start_ts"),
        col("event_ts").alias("stop_ts"),
        ms_before.alias("ms_before_midnight"),
        ms_after.alias("ms_after_midnight"),
        (ms_before + ms_after).alias("play_duration_ms"),
    )


def find_listens(events: DataFrame, users: GroupSpec | None = None) -> DataFrame:
    """Return one row per listen: a stop at least 1 ms after the previous event for the same user, track and day.

    Redelivered events add no listens. If there are no hot users, the output is partitioned by user, so
    per-user reports need no further shuffle.
    """
    return (
        with_play_span(
            sequence_daily_events(filter_complete_events(events), users=users)
        )
        .filter("play_duration_ms > 0")
        .selectExpr(
            "user_id",
            "track_id",
            "event_date AS day",
            "year(event_date) AS year",
            "play_start_ts AS start_ts",
            "event_ts AS end_ts",
            "play_duration_ms AS listen_ms",
        )
    )


def explode_listen_boundaries(listens: DataFrame) -> DataFrame:
    """Emit two rows per listen: a ``change`` of 1 at its start and -1 at its end, in milliseconds since midnight."""
    boundaries = stack(
        lit(2), ms_of_day("start_ts"), lit(1), ms_of_day("end_ts"), lit(-1)
    )
    return listens.select(
        "user_id", "track_id", "day", boundaries.alias("at_ms", "change")
    )


def aggregate_track_totals(listens: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate the listen count, listening time, and first and last day per user, track and period."""
    return listens.groupBy("user_id", "track_id", *period_cols).agg(
        count("*").alias("listens"),
        F.sum("listen_ms").alias("listen_ms"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def filter_play_events(events: DataFrame) -> DataFrame:
    """Return complete play events with their ``day``. Redeliveries are left for callers to deduplicate."""
    play_events = filter_complete_events(events).filter("event_name = 'play'")
    return play_events.select(
        "user_id", "track_id", "event_ts", utc_date("event_ts").alias("day")
    )


def find_starts(events: DataFrame) -> DataFrame:
    """Deduplicate play events to one row per start."""
    return distinct_within(
        filter_play_events(events), detect_hot_users(filter_complete_events(events))
    )


def get_started_tracks(events: DataFrame) -> DataFrame:
    """Return the distinct (user, track) pairs with at least one start."""
    return filter_play_events(events).select("user_id", "track_id").distinct()


def sequence_starts(events: DataFrame) -> DataFrame:
    """Return one row per start, with the user's previously started track in the same session, if any.

    ``gap_us`` is the time since that previous start, in microseconds.
    """
    sequenced = with_previous(
        filter_play_events(events),
        detect_hot_users(filter_complete_events(events)),
        ["event_ts", "track_id"],
    )
    gap = micros_between("prev_event_ts", "event_ts")
    return sequenced.filter(
        "NOT (prev_event_ts <=> event_ts AND prev_track_id <=> track_id)"
    ).select(
        "user_id",
        "track_id",
        "event_ts",
        when(gap <= SESSION_GAP_US, col("prev_track_id")).alias("prev_track_id"),
        when(gap <= SESSION_GAP_US, gap).alias("gap_us"),
    )
