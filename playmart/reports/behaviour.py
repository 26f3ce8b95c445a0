"""Listening behaviour reports: sessions, track transitions, account sharing and repeat plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from playmart.functions.times import HOUR_US, micros_between, utc_date
from playmart.operators.ordered import (
    distinct_within,
    detect_hot_groups,
    with_lookback_columns,
    max_before,
    sum_before,
)
from playmart.operators.plays import (
    SESSION_GAP_US,
    find_listens,
    filter_complete_events,
    explode_listen_boundaries,
    filter_play_events,
    sequence_starts,
    detect_hot_users,
)
from playmart.operators.ranking import best_by
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

BURST_THRESHOLD = 20


def sessionize_events(events: DataFrame) -> DataFrame:
    """Group each user's listens into sessions, splitting on inactivity gaps longer than 30 minutes."""
    user_groups = detect_hot_users(filter_complete_events(events))
    order_by = ["start_ts", "track_id"]
    is_same_session = micros_between("silent_since", "start_ts") <= SESSION_GAP_US
    listens = with_lookback_columns(
        find_listens(events, user_groups),
        user_groups,
        order_by,
        silent_since=max_before("end_ts"),
    )
    listens = listens.withColumn("opens", when(is_same_session, 0).otherwise(1))
    return (
        with_lookback_columns(
            listens, user_groups, order_by, earlier_sessions=sum_before("opens")
        )
        .groupBy("user_id", expr("int(earlier_sessions + opens) AS session_no"))
        .agg(
            F.min("start_ts").alias("session_start"),
            F.max("end_ts").alias("session_end"),
            count("*").alias("listens"),
            count_distinct("track_id").alias("tracks"),
            F.sum("listen_ms").alias("listen_ms"),
        )
    )


def compute_track_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct listeners and probability of each track-to-track transition."""
    transitions = materialize(
        sequence_starts(events)
        .filter("prev_track_id IS NOT NULL")
        .groupBy(
            col("prev_track_id").alias("from_track_id"),
            col("track_id").alias("to_track_id"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    outgoing_totals = transitions.groupBy("from_track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return skew_join(transitions, outgoing_totals, "from_track_id").selectExpr(
        *transitions.columns, "transitions / leaving AS probability"
    )


def find_shared_account_days(events: DataFrame) -> DataFrame:
    """Find the days on which each account had concurrent listens, with its distinct IP address count."""
    user_groups = detect_hot_users(filter_complete_events(events))
    # Ends sort before starts, so back-to-back listens don't count as overlapping.
    concurrency = with_lookback_columns(
        explode_listen_boundaries(find_listens(events, user_groups)),
        user_groups.split_by("day"),
        ["at_ms", "change", "track_id"],
        running=sum_before("change"),
    )
    # An overlap starts when concurrency rises from 1 to 2 and ends when it drops back to 1.
    is_overlap_boundary = (
        "(running = 1 AND change = 1) OR (running = 2 AND change = -1)"
    )
    shared_days = (
        concurrency.groupBy("user_id", "day")
        .agg(
            expr("int(max(running + change))").alias("peak_listens"),
            expr(f"sum(if({is_overlap_boundary}, -change * at_ms, 0))").alias(
                "overlap_ms"
            ),
        )
        .filter("peak_listens >= 2")
    )
    ip_counts = events.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        count_distinct("ipv4").alias("addresses")
    )
    return shared_days.join(ip_counts, ["user_id", "day"])


def find_repeat_play_bursts(
    events: DataFrame, burst: int = BURST_THRESHOLD
) -> DataFrame:
    """Find users who started the same track at least ``burst`` times within an hour.

    Each play event opens a one-hour window. Its burst size is the difference between the running play counts
    at the two window boundaries, which avoids recounting the same events for every row of a sliding window.
    """
    keys = ["user_id", "track_id"]
    plays = filter_play_events(events).drop("day")
    # Prefilter before deduplicating: a count that includes redeliveries is cheap and rules out nearly all pairs.
    candidate_pairs = materialize(
        plays.groupBy(*keys).count().filter(col("count") >= burst)
    )
    groups = detect_hot_groups(plays, *keys)
    boundaries = distinct_within(
        skew_join(plays, candidate_pairs, keys, "left_semi"), groups
    ).selectExpr(
        "*",
        f"stack(2, unix_micros(event_ts), 1, unix_micros(event_ts) + {HOUR_US}, 0) AS (mark_us, is_start)",
    )
    burst_pairs = materialize(
        with_lookback_columns(
            boundaries, groups, ["mark_us", "is_start"], earlier=sum_before("is_start")
        )
        .groupBy(*keys, "event_ts")
        .agg(expr("max(earlier) - min(earlier)").alias("burst"))
        .groupBy(*keys)
        .agg(
            F.max("burst").alias("max_burst"),
            best_by("event_ts", "burst").alias("burst_ts"),
            count("*").alias("starts"),
        )
        .filter(col("max_burst") >= burst)
    )
    track_starts = (
        skew_join(plays, burst_pairs.select("track_id").distinct(), "track_id")
        .distinct()
        .groupBy("track_id")
    )
    return skew_join(burst_pairs, track_starts.count(), "track_id").selectExpr(
        *burst_pairs.columns, "starts / count AS track_share"
    )
