"""Data quality queries for the event log and the fact load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_date_dimension,
)
from playmart.queries.sql_terms import PLAYS_CTE, EVENT_TIEBREAK_ORDER
from playmart.reports import quality
from playmart.sources.inputs import (
    read_catalog,
    read_events,
    read_input,
    read_star_export,
)

EVENT_LOG_HEALTH_SQL = """
WITH delays AS (
    SELECT *, event_ts::DATE AS event_date,
           floor((epoch_us(landed_at) - epoch_us(event_ts)) / 1000000)::BIGINT AS delay_s FROM user_events
), placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY event_date ORDER BY delay_s)
              // count(*) OVER (PARTITION BY event_date) AS reached FROM delays)
SELECT event_date, count(*) AS events, count(DISTINCT event_id) AS event_ids,
       count(*) - count(user_id) AS no_user, count(*) - count(track_id) AS no_track,
       count(*) FILTER (landed_at::DATE > event_date) AS late_events,
       count(*) FILTER (landed_at < event_ts) AS early_events,
       min(delay_s) FILTER (reached >= 50) AS median_delay_s, min(delay_s) FILTER (reached >= 99) AS p99_delay_s,
       max(delay_s) AS max_delay_s
FROM placed GROUP BY event_date"""


def event_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness, duplicate and latency metrics to help decide when a day is safe to load."""
    return quality.compute_log_health(read_events(spark, data_dir))


DEVICE_CLOCK_FAULTS_SQL = """
SELECT user_id, user_agent, landed_at::DATE AS landed_date, count(*) AS events,
       count(*) FILTER (event_ts > landed_at) AS early_events,
       count(*) FILTER (event_ts < landed_at - INTERVAL 365 DAY) AS reset_events,
       max(greatest(epoch_us(event_ts) - epoch_us(landed_at), 0)) // 1000 AS ahead_ms
FROM user_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3 HAVING early_events > 0 OR reset_events > 0"""


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices with forward clock skew or clock resets, by ingestion date."""
    return quality.detect_clock_faults(read_events(spark, data_dir))


PAIRING_ANOMALIES_SQL = f"""
WITH neighbours AS (
    SELECT event_ts::DATE AS event_date, coalesce(event_name, '') AS name,
           lag(name) OVER history AS name_before, lead(name) OVER history AS name_after
    FROM user_events WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW history AS (PARTITION BY event_ts::DATE, user_id, track_id ORDER BY event_ts, {EVENT_TIEBREAK_ORDER}))
SELECT event_date, count(*) AS events,
       count(*) FILTER (name = 'stop' AND name_before = 'play') AS clean_pairs,
       count(*) FILTER (name = 'play' AND name_after IS DISTINCT FROM 'stop') AS unfinished_plays,
       count(*) FILTER (name = 'stop' AND name_before IS NULL) AS orphan_stops,
       count(*) FILTER (name = 'stop' AND name_before = 'stop') AS double_stops,
       count(*) FILTER (name = 'stop' AND name_before NOT IN ('play', 'stop')) AS interrupted_stops,
       count(*) FILTER (name NOT IN ('play', 'stop')) AS other_events
FROM neighbours GROUP BY event_date"""


def pairing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day that break the expected play/stop sequence and distort listening time."""
    return quality.count_pairing_anomalies(read_events(spark, data_dir))


FACT_RECONCILIATION_SQL = f"""
WITH {PLAYS_CTE}, by_play AS (
    SELECT event_date, count(*) AS plays, count(*) - count(play_start_ts) AS undated_plays,
           count(*) FILTER ((track_id IN (SELECT track_id FROM track_catalog)) IS NOT TRUE) AS dropped_plays
    FROM plays GROUP BY event_date
), by_fact AS (
    SELECT event_date, count(row_index) AS facts,
           count(row_index) FILTER (profile.user_id IS NULL) AS unknown_user_facts,
           coalesce(sum(play_duration_ms) FILTER (row_index IS NOT NULL), 0)::BIGINT AS fact_ms
    FROM plays LEFT JOIN track_catalog USING (track_id) LEFT JOIN user_profiles profile USING (user_id)
    GROUP BY event_date)
SELECT event_date, events, plays, undated_plays, dropped_plays, facts,
       facts - plays + dropped_plays AS extra_facts, unknown_user_facts, fact_ms
FROM (SELECT event_date, count(*) AS events FROM spans GROUP BY ALL)
JOIN by_play USING (event_date) JOIN by_fact USING (event_date)"""


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily event and fact counts, reporting dropped plays, join fan-out, null dates and unknown users."""
    profiles = read_input(spark, data_dir, "user_profiles")
    return quality.reconcile_facts(
        read_events(spark, data_dir), profiles, read_catalog(spark, data_dir)
    )


def _key_audit_sql(dimension: str, keys_sql: str, fact_key: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, count(*) AS dimension_rows, count(DISTINCT key) FILTER (rows > 1) AS repeated_keys,
       count(DISTINCT key) FILTER (NOT EXISTS (FROM facts WHERE {fact_key} = key)) AS unused_keys,
       (SELECT count(*) FROM facts) AS facts, (SELECT count(*) - count({fact_key}) FROM facts) AS keyless_facts,
       (SELECT count({fact_key}) FROM facts ANTI JOIN ({keys_sql}) known(key) ON {fact_key} = known.key) AS orphan_facts
FROM (SELECT key, count(*) OVER (PARTITION BY key) AS rows FROM ({keys_sql}) defined(key))
HAVING dimension_rows + facts > 0"""


_CALENDAR_KEYS = f"""
    SELECT strftime(day, '%Y%m%d')::INT
    FROM generate_series(DATE '{CALENDAR_START_DATE}', DATE '{CALENDAR_END_DATE}', INTERVAL 1 DAY) days(day)"""

STAR_KEY_AUDIT_SQL = f"""
WITH facts AS (FROM stored_trackplays) {_key_audit_sql("dim_users", "SELECT user_dim_id FROM stored_users", "user_dim_id")}
UNION ALL {_key_audit_sql("dim_tracks", "SELECT track_dim_id FROM stored_tracks", "track_dim_id")}
UNION ALL {_key_audit_sql("dim_dates", _CALENDAR_KEYS, "play_start_date_dim_id")}"""


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity between the exported star schema's facts and its user, track and date dimensions."""
    return quality.audit_keys(
        *read_star_export(spark, data_dir), build_date_dimension(spark)
    )


UNKNOWN_TRACK_BACKLOG_SQL = """
SELECT track_id, count(*) AS events, count(DISTINCT user_id) AS listeners, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       (track_id IN (SELECT unnest(track_ids) FROM api_requests WHERE endpoint = 'tracks')) IS TRUE AS requested,
       row_number() OVER (ORDER BY listeners DESC, events DESC, track_id) AS priority
FROM user_events ANTI JOIN track_catalog USING (track_id) WHERE track_id IS NOT NULL GROUP BY track_id"""


def unknown_track_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks missing from the catalog, ranked by priority; the fact load drops their plays."""
    requests = read_input(spark, data_dir, "api_requests")
    return quality.find_unknown_tracks(
        read_events(spark, data_dir), read_catalog(spark, data_dir), requests
    )
