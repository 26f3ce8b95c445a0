"""Audience metrics: active users, retention, hourly activity, platform usage and concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofweek,
    expr,
    lag,
    lead,
    least,
    lit,
    timestamp_millis,
    trunc,
    unix_date,
    when,
)

from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, ms_of_day, utc_date
from playmart.operators.plays import explode_listen_boundaries, filter_play_events
from playmart.operators.ranking import best_by
from playmart.schemas import EVENT_SCHEMA

# Lookback window for each active user metric, including the current day.
ACTIVITY_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

# User agent regex for each platform. The first match wins: Android user agents also contain "Linux".
PLATFORM_PATTERNS = {
    "android": "android",
    "ios": "iphone|ipad",
    "windows": "windows",
    "mac": "macintosh",
    "linux": "linux",
}


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts and new users for each day with a play event.

    Each user is attributed to their most recent active day. This allows pre-aggregating by day and gap to
    the next active day, so only the counts are exploded over the following days rather than per-user rows.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_counts = (
        filter_play_events(events)
        .select("user_id", "day")
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("days_to_next"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_to_next", "is_first")
        .agg(count("*").alias("users"))
    )
    return (
        gap_counts.withColumn("age", expr("explode(sequence(0, days_to_next - 1))"))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, users, 0)) AS {name}")
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ),
            expr("sum(if(age = 0 AND is_first, users, 0)) AS new_listeners"),
        )
        .filter("daily > 0")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first play event."""
    user_weeks = (
        filter_play_events(events)
        .select("user_id", trunc("day", "week").alias("week"))
        .distinct()
    )
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"))
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
    )
    return cohorts.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def aggregate_by_weekday_hour(listens: DataFrame) -> DataFrame:
    """Aggregate listens by weekday and UTC hour, splitting each listen across the hours it spans."""
    intervals = listens.withColumns(
        {"from_ms": ms_of_day("start_ts"), "to_ms": ms_of_day("end_ts")}
    )
    overlap_ms_expr = (
        f"least(to_ms, (hour + 1) * {HOUR_MS}) - greatest(from_ms, hour * {HOUR_MS})"
    )
    return (
        intervals.withColumn(
            "hour",
            expr(
                f"explode(sequence(from_ms div {HOUR_MS}, (to_ms - 1) div {HOUR_MS}))"
            ),
        )
        .withColumn("part_ms", expr(overlap_ms_expr))
        .groupBy(
            dayofweek("day").alias("day_of_week"), col("hour").cast("int").alias("hour")
        )
        .agg(
            F.sum("part_ms").alias("listen_ms"),
            count("*").alias("listens"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def parse_platform(user_agent_col: str) -> Column:
    """Classify a user agent as a key of ``PLATFORM_PATTERNS``, 'other' (no match) or 'unknown' (null or empty)."""
    platform = when(coalesce(user_agent_col, lit("")) == "", "unknown")
    for name, pattern in PLATFORM_PATTERNS.items():
        platform = platform.when(col(user_agent_col).rlike(f"(?i){pattern}"), name)
    return platform.otherwise("other")


def compute_platform_usage(events: DataFrame) -> DataFrame:
    """Compute distinct plays, listeners and share of plays per month and platform."""
    plays = (
        events.filter("event_name = 'play' AND event_ts IS NOT NULL")
        .select(*EVENT_SCHEMA.names)
        .distinct()
    )
    device_plays = plays.groupBy(
        trunc(utc_date("event_ts"), "month").alias("month"), "user_id", "user_agent"
    ).count()
    return (
        device_plays.groupBy("month", parse_platform("user_agent").alias("platform"))
        .agg(
            F.sum("count").alias("plays"), count_distinct("user_id").alias("listeners")
        )
        .withColumn("share", expr("plays / sum(plays) OVER (PARTITION BY month)"))
    )


def compute_daily_concurrency(listens: DataFrame) -> DataFrame:
    """Compute the exact peak and mean number of concurrent listens per day.

    Concurrency is a running sum of starts and ends, computed first within each minute (at most 60,000 rows)
    and then across each day's minutes (at most 1,440), so window partitions stay bounded as the audience grows.
    """
    minute_window = Window.partitionBy("day", "minute").orderBy("at_ms")
    minute_stats = (
        explode_listen_boundaries(listens)
        .groupBy("day", "at_ms")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", expr(f"at_ms div {MINUTE_MS}"))
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            best_by("at_ms", "rise").alias("at_ms"),
            expr("sum(-change * at_ms)").alias("listen_ms"),
        )
    )
    starting_concurrency = F.sum("change").over(
        Window.partitionBy("day").orderBy("minute")
    ) - col("change")
    return (
        minute_stats.withColumn("level", starting_concurrency + col("rise"))
        .groupBy("day")
        .agg(
            F.max("level").alias("peak_listens"),
            timestamp_millis(
                unix_date("day").cast("long") * DAY_MS + best_by("at_ms", "level")
            ).alias("peak_ts"),
            (F.sum("listen_ms") / DAY_MS).alias("mean_listens"),
        )
    )
