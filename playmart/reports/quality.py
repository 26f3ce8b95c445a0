"""Data quality reports: event log completeness, consistency and reconciliation with the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from playmart.functions.times import HOUR_US, micros_between, utc_date
from playmart.operators.plays import (
    OTHER,
    PLAY,
    STOP,
    sequence_daily_events,
    filter_complete_events,
    pair_plays,
)
from playmart.operators.ranking import number_rows
from playmart.operators.responses import extract_requested_tracks
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

CLOCK_RESET_THRESHOLD_DAYS = 365


def compute_log_health(events: DataFrame) -> DataFrame:
    """Compute daily row counts, distinct and missing ID counts, and ingestion delay metrics.

    Exact percentiles come from a delay histogram with one-second buckets. The number of buckets per day is
    bounded by the age of the log in seconds, regardless of row count.
    """
    events_with_delay = events.withColumns(
        {
            "event_date": utc_date("event_ts"),
            "landed_date": utc_date("landed_at"),
            "delay_us": micros_between("event_ts", "landed_at"),
        }
    )
    quality_checks = {
        "no_user": "user_id IS NULL",
        "no_track": "track_id IS NULL",
        "late_events": "landed_date > event_date",
        "early_events": "delay_us < 0",
    }
    delay_s = F.expr("(delay_us - pmod(delay_us, 1000000)) div 1000000").alias(
        "delay_s"
    )
    histogram = events_with_delay.groupBy("event_date", delay_s).agg(
        count("*").alias("events"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in quality_checks.items()
        ),
    )
    day_window = Window.partitionBy("event_date")
    window_counts = {
        "reached": F.sum("events").over(day_window.orderBy("delay_s")),
        "total": F.sum("events").over(day_window),
    }
    delay_exprs = {
        "median_delay_s": "min(delay_s) FILTER (WHERE 100 * reached >= 50 * total)",
        "p99_delay_s": "min(delay_s) FILTER (WHERE 100 * reached >= 99 * total)",
        "max_delay_s": "max(delay_s)",
    }
    daily_stats = (
        histogram.withColumns(window_counts)
        .groupBy("event_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", *quality_checks)),
            *(F.expr(expr).alias(name) for name, expr in delay_exprs.items()),
        )
    )
    id_counts = events_with_delay.groupBy(col("event_date").alias("day")).agg(
        count_distinct("event_id").alias("event_ids")
    )
    return daily_stats.join(id_counts, F.expr("event_date <=> day")).select(
        "event_date", "events", "event_ids", *quality_checks, *delay_exprs
    )


def detect_clock_faults(events: DataFrame) -> DataFrame:
    """Detect clock skew and resets per device (user and user agent) and ingestion date.

    An event can't be ingested before it occurs, so the clock was fast by at least ``ahead_ms``. An event that
    arrives over a year late indicates a clock reset. Either fault can assign facts to the wrong date.
    """
    agg_exprs = (
        "count(*) AS events",
        "count_if(ahead_us > 0) AS early_events",
        f"count_if(-ahead_us > {CLOCK_RESET_THRESHOLD_DAYS * 24 * HOUR_US}) AS reset_events",
        "greatest(max(ahead_us), 0) div 1000 AS ahead_ms",
    )
    return (
        events.filter("user_id IS NOT NULL AND event_ts IS NOT NULL")
        .withColumn("ahead_us", micros_between("landed_at", "event_ts"))
        .groupBy("user_id", "user_agent", utc_date("landed_at").alias("landed_date"))
        .agg(*map(F.expr, agg_exprs))
        .filter("early_events + reset_events > 0")
    )


def count_pairing_anomalies(events: DataFrame) -> DataFrame:
    """Count valid play/stop pairs and each type of pairing anomaly per day."""
    conditions = {
        "events": "true",
        "clean_pairs": f"kind = {STOP} AND prev_kind = {PLAY}",
        "plays": f"kind = {PLAY}",
        "orphan_stops": f"kind = {STOP} AND prev_kind IS NULL",
        "double_stops": f"kind = {STOP} AND prev_kind = {STOP}",
        "interrupted_stops": f"kind = {STOP} AND prev_kind = {OTHER}",
        "other_events": f"kind = {OTHER}",
    }
    return (
        sequence_daily_events(filter_complete_events(events))
        .groupBy("event_date")
        .agg(
            *(
                F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("plays", F.expr("plays - clean_pairs"))
        .withColumnRenamed("plays", "unfinished_plays")
    )


def reconcile_facts(
    events: DataFrame, profiles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the plays per day that the fact load drops, duplicates, or can't match to a date or user."""
    listing_counts = catalog.groupBy("track_id").agg(count("*").alias("listings"))
    known_users = profiles.select("user_id", lit(True).alias("has_profile"))
    plays = skew_join(
        skew_join(pair_plays(events), listing_counts, "track_id", "left"),
        known_users,
        "user_id",
        "left",
    )
    agg_exprs = (
        "sum(events) AS events",
        "count(*) AS plays",
        "count_if(play_start_ts IS NULL) AS undated_plays",
        "count_if(listings = 0) AS dropped_plays",
        "sum(listings) AS facts",
        "sum(greatest(listings - 1, 0)) AS extra_facts",
        "sum(if(has_profile, 0, listings)) AS unknown_user_facts",
        "sum(listings * coalesce(play_duration_ms, 0)) AS fact_ms",
    )
    return (
        plays.fillna(0, ["listings"]).groupBy("event_date").agg(*map(F.expr, agg_exprs))
    )


def trace_plays(
    events: DataFrame, facts: DataFrame, dim_users: DataFrame, dim_tracks: DataFrame
) -> DataFrame:
    """Compare logged play totals with stored fact totals per user and track, matching via dimension keys."""

    def aggregate_totals(df: DataFrame, user_col: str, prefix: str) -> DataFrame:
        agg_exprs = f"count(*) AS {prefix}s", f"sum(play_duration_ms) AS {prefix}_ms"
        return df.groupBy(user_col, "track_id").agg(*map(F.expr, agg_exprs))

    users = dim_users.selectExpr(
        "user_dim_id", "user_id", "name", "bigint(size(track_ids)) AS pool_size"
    )
    play_totals = skew_join(
        aggregate_totals(pair_plays(events), "user_id", "play"), users, "user_id"
    )
    fact_totals = aggregate_totals(
        skew_join(facts, dim_tracks, "track_dim_id"), "user_dim_id", "fact"
    )
    comparison = play_totals.join(
        fact_totals, ["user_dim_id", "track_id"], "left"
    ).fillna(0)
    return comparison.select(
        "user_dim_id",
        "user_id",
        "name",
        "track_id",
        "pool_size",
        "plays",
        "play_ms",
        "facts",
        "fact_ms",
    )


def audit_keys(
    facts: DataFrame, dim_users: DataFrame, dim_tracks: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """Count duplicate keys, unused keys and facts with null or orphaned foreign keys for each dimension.

    Parquet tables enforce no constraints, so this checks key uniqueness and referential integrity. Foreign
    and primary keys are unioned and counted in one aggregation, which scans the facts once and needs no join.
    """
    foreign_keys = facts.selectExpr(
        "stack(3, 'dim_users', user_dim_id, 'dim_tracks', track_dim_id, 'dim_dates', bigint(play_start_date_dim_id))"
        " AS (dimension, key)",
        "true AS is_use",
    )
    key_counts = (
        foreign_keys.union(dim_users.selectExpr("'dim_users'", "user_dim_id", "false"))
        .union(dim_tracks.selectExpr("'dim_tracks'", "track_dim_id", "false"))
        .union(dim_dates.selectExpr("'dim_dates'", "date_dim_id", "false"))
        .groupBy("dimension", "key")
        .agg(
            F.expr("count_if(is_use) AS uses"),
            F.expr("count_if(NOT is_use) AS definitions"),
        )
    )
    agg_exprs = (
        "sum(definitions) AS dimension_rows",
        "count_if(key IS NOT NULL AND definitions > 1) AS repeated_keys",
        "count_if(key IS NOT NULL AND uses = 0) AS unused_keys",
        "sum(uses) AS facts",
        "sum(if(key IS NULL, uses, 0)) AS keyless_facts",
        "sum(if(key IS NOT NULL AND definitions = 0, uses, 0)) AS orphan_facts",
    )
    return key_counts.groupBy("dimension").agg(*map(F.expr, agg_exprs))


def find_unknown_tracks(
    events: DataFrame, catalog: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find played tracks that are missing from the catalog and rank them by lookup priority."""
    user_track_stats = (
        events.filter("track_id IS NOT NULL")
        .groupBy("track_id", "user_id")
        .agg(
            count("*").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    unknown_tracks = (
        skew_join(
            user_track_stats,
            catalog.select("track_id").distinct(),
            "track_id",
            "left_anti",
        )
        .groupBy("track_id")
        .agg(
            F.sum("events").alias("events"),
            count("user_id").alias("listeners"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    requested_tracks = (
        extract_requested_tracks(requests)
        .select("track_id", lit(True).alias("requested"))
        .distinct()
    )
    backlog = materialize(
        unknown_tracks.join(requested_tracks, "track_id", "left").fillna(
            False, ["requested"]
        )
    )
    return number_rows(
        backlog, [desc("listeners"), desc("events"), "track_id"], "priority"
    )
