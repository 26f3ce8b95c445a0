"""Queries for aggregate audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.publish import publish_artist_audiences
from playmart.queries.sql_terms import EVENT_FIELDS, LISTENS_CTE, STARTS_CTE
from playmart.queries.trial import create_scratch_warehouse, read_listens
from playmart.reports import audience, sketches
from playmart.sources.inputs import read_catalog, read_events

ACTIVE_LISTENERS_SQL = f"""
WITH {STARTS_CTE}, visits AS (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen FROM starts)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS daily,
       count(DISTINCT user_id) FILTER (seen >= day - 6) AS weekly, count(DISTINCT user_id) AS monthly,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_listeners
FROM (SELECT DISTINCT day FROM starts) JOIN visits ON seen BETWEEN day - 29 AND day GROUP BY day"""


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active listener counts for each day."""
    return audience.count_active_users(read_events(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {STARTS_CTE}, members AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM starts GROUP BY user_id)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM starts JOIN members USING (user_id) GROUP BY 1, 2, 3"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new listeners."""
    return audience.compute_cohort_retention(read_events(spark, data_dir))


LISTENING_CLOCK_SQL = f"""
WITH {LISTENS_CTE}, parts AS (
    SELECT *, epoch_ms(day) + hour * 3600000 AS hour_ms,
           least(to_ms, hour_ms + 3600000) - greatest(from_ms, hour_ms) AS part_ms
    FROM (SELECT *, unnest(range(24)) AS hour FROM listens))
SELECT (dayofweek(day) + 1)::INT AS day_of_week, hour::INT AS hour, sum(part_ms)::BIGINT AS listen_ms,
       count(*) AS listens, count(DISTINCT user_id) AS listeners
FROM parts WHERE part_ms > 0 GROUP BY ALL"""


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by day of week and hour."""
    return audience.aggregate_by_weekday_hour(read_listens(spark, data_dir))


PLATFORM_USAGE_SQL = f"""
WITH presses AS (
    SELECT DISTINCT {EVENT_FIELDS},
           translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent
    FROM user_events WHERE event_name = 'play' AND event_ts IS NOT NULL)
SELECT date_trunc('month', event_ts)::DATE AS month,
       CASE WHEN agent LIKE '%android%' THEN 'android' WHEN agent LIKE '%iphone%' OR agent LIKE '%ipad%' THEN 'ios'
            WHEN agent LIKE '%windows%' THEN 'windows' WHEN agent LIKE '%macintosh%' THEN 'mac'
            WHEN agent LIKE '%linux%' THEN 'linux' WHEN agent != '' THEN 'other' ELSE 'unknown' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, plays / sum(plays) OVER (PARTITION BY month) AS share
FROM presses GROUP BY month, platform"""


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage by device platform."""
    return audience.compute_platform_usage(read_events(spark, data_dir))


PEAK_CONCURRENCY_SQL = f"""
WITH {LISTENS_CTE}, levels AS (
    SELECT day, at_ms, ms, sum(change) OVER (PARTITION BY day ORDER BY at_ms) AS level
    FROM (SELECT day, from_ms AS at_ms, 1 AS change, ms FROM listens UNION ALL SELECT day, to_ms, -1, 0 FROM listens))
SELECT day, max(level)::BIGINT AS peak_listens,
       epoch_ms(first(at_ms ORDER BY level DESC, at_ms))::TIMESTAMPTZ AS peak_ts, sum(ms) / 86400000 AS mean_listens
FROM levels GROUP BY day"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent listens per day, for capacity planning."""
    return audience.compute_daily_concurrency(read_listens(spark, data_dir))


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per artist and day, then use them to estimate monthly and all-time unique listeners."""
    return publish_artist_audiences(
        create_scratch_warehouse(spark),
        read_events(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listen duration quantiles per genre."""
    return sketches.estimate_duration_quantiles(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tracks, accounts and IP addresses in the event log."""
    return sketches.find_heavy_hitters(read_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of listeners shared by each pair of genres."""
    return sketches.estimate_genre_overlaps(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )
