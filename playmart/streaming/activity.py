"""Streaming views of recent activity: trending tracks, sessions and unfinished plays.

These streams drop events outside the allowed clock skew and process the rest in landing order, which bounds their
lookback. Pass a stream without a batch size limit, so that all pending files can be ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    monotonically_increasing_id,
    unix_micros,
    when,
    window,
)

from playmart.functions.times import HOUR_US, micros_between
from playmart.operators.events import event_digest
from playmart.operators.ordered import (
    distinct_within,
    detect_hot_groups,
    with_lookback_columns,
    max_before,
    sum_before,
)
from playmart.operators.plays import SESSION_GAP_US, filter_complete_events
from playmart.operators.ranking import top_k
from playmart.schemas import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, Table, columns
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse
from playmart.streaming.landing import run_in_landing_order
from playmart.streaming.runner import (
    MAX_CLOCK_SKEW_HOURS,
    WATERMARK_DELAY,
    StreamRun,
    first_deliveries,
)

TREND_WINDOW, TREND_SLIDE = "24 hours", "6 hours"
TREND_LENGTH = 10
STOP_WITHIN_US = HOUR_US

TRENDING_TRACKS = Table(
    "trending_tracks",
    columns(window_start=TIMESTAMP, position=INT, track_id=STRING, starts=BIGINT),
)

OPEN_SESSIONS = Table(
    "open_sessions",
    columns(
        user_id=STRING,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        events=BIGINT,
        plays=BIGINT,
    ),
)
CLOSED_SESSIONS = Table(
    "closed_sessions",
    columns(OPEN_SESSIONS.schema, batch_id=BIGINT),
    partition="batch_id",
)

WAITING_PLAYS = Table(
    "waiting_plays", columns(user_id=STRING, track_id=STRING, play_ts=TIMESTAMP)
)
PLAY_ALERTS = Table(
    "unfinished_play_alerts",
    columns(WAITING_PLAYS.schema, batch_id=BIGINT),
    partition="batch_id",
)
_LOOSE_ENDS = columns(
    user_id=STRING,
    track_id=STRING,
    event_ts=TIMESTAMP,
    is_start=BOOLEAN,
    is_recent=BOOLEAN,
)

# A no-data micro-batch would only evict state, which the next batch with data does anyway.
_DATA_BATCHES_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def follow_trends(events: DataFrame, warehouse: Warehouse, run: StreamRun) -> None:
    """Maintain the top ten tracks by start count for each sliding 24-hour window in ``trending_tracks``.

    Counts only increase, so a window's new top ten can be computed from its previous top ten and the updated counts.
    """

    def get_top_tracks(df: DataFrame) -> DataFrame:
        return top_k(df, ["window_start"], [desc("starts"), "track_id"], TREND_LENGTH)

    def update_trending_tracks(updated_counts: DataFrame, _: int) -> None:
        candidates = warehouse.read(TRENDING_TRACKS).unionByName(
            get_top_tracks(updated_counts)
        )
        latest_counts = candidates.groupBy("window_start", "track_id").agg(
            F.max("starts").alias("starts")
        )
        warehouse.replace(TRENDING_TRACKS, get_top_tracks(latest_counts))

    def count_starts(starts: DataFrame, job_run: StreamRun) -> None:
        counts = (
            first_deliveries(starts.drop("landed_at"), WATERMARK_DELAY)
            .groupBy(window("event_ts", TREND_WINDOW, TREND_SLIDE), "track_id")
            .agg(count("*").alias("starts"))
            .selectExpr("window.start AS window_start", "track_id", "starts")
        )
        job_run.run(
            counts.writeStream.outputMode("update").foreachBatch(
                update_trending_tracks
            ),
            _DATA_BATCHES_ONLY,
        )

    play_events = filter_complete_events(events).filter("event_name = 'play'")
    run_in_landing_order(
        play_events.select("user_id", "track_id", "event_ts", "landed_at"),
        run,
        count_starts,
    )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each user's sessions that are within the session gap of each other. A single event counts as a session."""
    user_groups = detect_hot_groups(pieces, "user_id")
    order_cols = ["first_ts", "last_ts"]
    count_aggs = F.sum("events").alias("events"), F.sum("plays").alias("plays")
    if user_groups.is_hot is None:
        # A row id breaks ties without holding every row in a hash table, as aggregating identical spans would.
        spans = pieces.repartition("user_id").withColumn(
            "row", monotonically_increasing_id()
        )
        order_cols = [*order_cols, "row"]
    else:
        spans = pieces.groupBy("user_id", *order_cols).agg(*count_aggs)
    is_within_gap = micros_between("silent_since", "first_ts") <= SESSION_GAP_US
    flagged = with_lookback_columns(
        spans, user_groups, order_cols, silent_since=max_before("last_ts")
    )
    flagged = flagged.withColumn("opens", when(is_within_gap, 0).otherwise(1))
    return (
        with_lookback_columns(
            flagged, user_groups, order_cols, before=sum_before("opens")
        )
        .groupBy("user_id", expr("before + opens"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *count_aggs,
        )
        .select(*OPEN_SESSIONS.schema.names)
    )


def follow_sessions(events: DataFrame, warehouse: Warehouse, run: StreamRun) -> None:
    """Merge each batch into ``open_sessions``, and move sessions that can no longer grow to ``closed_sessions``."""

    def sessionize(ordered_events: DataFrame, job_run: StreamRun) -> None:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_ts_agg = F.max(unix_micros("last_ts")).alias("newest_us")
            observation = Observation()

            def update_state(state_df: DataFrame) -> DataFrame:
                open_sessions = state_df.filter(
                    _is_session_open(state_df.agg(latest_ts_agg).first()["newest_us"])
                )
                return merge_sessions(
                    open_sessions.union(
                        materialize(_aggregate_partial_sessions(batch_df))
                    )
                ).observe(observation, latest_ts_agg)

            with scratch_scope():
                sessions = job_run.carry_over(
                    batch_id, OPEN_SESSIONS.schema, update_state
                )
            is_open = _is_session_open(observation.get["newest_us"])
            warehouse.put_batch(CLOSED_SESSIONS, sessions.filter(~is_open), batch_id)
            warehouse.replace(OPEN_SESSIONS, sessions.filter(is_open))

        deduplicated = first_deliveries(
            ordered_events.drop("landed_at"), WATERMARK_DELAY
        )
        job_run.run(
            deduplicated.writeStream.foreachBatch(merge_batch), _DATA_BATCHES_ONLY
        )

    play_count = expr("bigint(event_name <=> 'play') AS plays")
    projected = events.select(
        "user_id", "event_ts", play_count, event_digest().alias("digest"), "landed_at"
    )
    run_in_landing_order(projected.filter("user_id IS NOT NULL"), run, sessionize)


def _aggregate_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows the length of the session gap.

    Events in one window always share a session. Rows per user are bounded by the time range, not the event count.
    """
    window_start = expr(
        f"unix_micros(event_ts) - pmod(unix_micros(event_ts), {SESSION_GAP_US})"
    )
    time_aggs = F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    count_aggs = count("*").alias("events"), F.sum("plays").alias("plays")
    return (
        events.groupBy("user_id", window_start)
        .agg(*time_aggs, *count_aggs)
        .select(*OPEN_SESSIONS.schema.names)
    )


def _is_session_open(latest_event_us: int | None) -> Column:
    """Check whether a session ends close enough to the latest event time that a timely event could still extend it."""
    return (
        unix_micros("last_ts")
        >= (latest_event_us or 0) - 2 * MAX_CLOCK_SKEW_HOURS * HOUR_US - SESSION_GAP_US
    )


def all_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the union of closed and open sessions."""
    return (
        warehouse.read(CLOSED_SESSIONS)
        .drop("batch_id")
        .unionByName(warehouse.read(OPEN_SESSIONS))
    )


def drop_stopped_starts(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop starts that have a stop for the same user and track in the next hour (inclusive).

    Scanning in reverse time order finds the next stop for each start. A range join would compare every start of
    a track on repeat with all of its stops.
    """
    groups = detect_hot_groups(events, "user_id", "track_id")
    with_reverse_time = distinct_within(events, groups).selectExpr(
        "*",
        "-unix_micros(event_ts) AS ago_us",
        "if(is_start, NULL, ago_us) AS stop_ago_us",
    )
    return (
        with_lookback_columns(
            with_reverse_time,
            groups,
            ["ago_us", "is_start"],
            next_stop=max_before("stop_ago_us"),
        )
        .filter(f"NOT is_start OR (ago_us - next_stop <= {STOP_WITHIN_US}) IS NOT TRUE")
        .select(*events.columns)
    )


def watch_unfinished_plays(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> None:
    """Maintain unmatched starts in ``waiting_plays``, and alert once a matching stop can no longer arrive.

    Each batch advances an event-time cutoff. Starts before the cutoff go to ``unfinished_play_alerts`` and stops
    before it are evicted, so the state covers only the last few days.
    """

    def run_alert_stream(ordered_events: DataFrame, job_run: StreamRun) -> None:
        def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
            max_landed_us = batch_df.agg(F.max(unix_micros("landed_at"))).first()[0]
            is_recent = (
                unix_micros("event_ts")
                >= max_landed_us - MAX_CLOCK_SKEW_HOURS * HOUR_US - STOP_WITHIN_US
            )

            def update_state(state_df: DataFrame) -> DataFrame:
                combined = (
                    state_df.filter("is_recent")
                    .drop("is_recent")
                    .unionByName(batch_df.drop("landed_at"))
                )
                return drop_stopped_starts(combined).withColumn("is_recent", is_recent)

            with scratch_scope():
                unmatched_starts = job_run.carry_over(
                    batch_id, _LOOSE_ENDS, update_state
                ).filter("is_start")
            unmatched_starts = unmatched_starts.withColumnRenamed("event_ts", "play_ts")
            warehouse.put_batch(
                PLAY_ALERTS, unmatched_starts.filter("NOT is_recent"), batch_id
            )
            warehouse.replace(WAITING_PLAYS, unmatched_starts.filter("is_recent"))

        job_run.run(ordered_events.writeStream.foreachBatch(emit_alerts))

    playback = filter_complete_events(events).filter("event_name IN ('play', 'stop')")
    projected = playback.selectExpr(
        "user_id",
        "track_id",
        "event_ts",
        "event_name = 'play' AS is_start",
        "landed_at",
    )
    run_in_landing_order(projected, run, run_alert_stream)


def unfinished_plays(warehouse: Warehouse) -> DataFrame:
    """Return the union of alerted plays and plays still waiting for a stop."""
    return (
        warehouse.read(PLAY_ALERTS)
        .drop("batch_id")
        .unionByName(warehouse.read(WAITING_PLAYS))
    )
