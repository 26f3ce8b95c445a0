"""Queries over per-account event sequences: sessions, track transitions and abuse detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models.bots import compute_bot_scores
from playmart.queries.sql_terms import LISTENS_CTE, STARTS_CTE
from playmart.reports import behaviour
from playmart.sources.inputs import read_events, read_input

LISTENING_SESSIONS_SQL = f"""
WITH {LISTENS_CTE}, marked AS (
    SELECT *, (start_ts <= INTERVAL 30 MINUTE + max(end_ts) OVER (
        PARTITION BY user_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens
    FROM listens)
SELECT user_id, session_no, min(start_ts) AS session_start, max(end_ts) AS session_end, count(*) AS listens,
       count(DISTINCT track_id) AS tracks, sum(ms)::BIGINT AS listen_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_ts)::INT AS session_no FROM marked)
GROUP BY user_id, session_no"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listens, starting a new session after more than 30 minutes of inactivity."""
    return behaviour.sessionize_events(read_events(spark, data_dir))


TRACK_TRANSITIONS_SQL = f"""
WITH {STARTS_CTE}, moves AS (
    SELECT user_id, track_id AS from_track_id, lead(track_id) OVER history AS to_track_id FROM starts
    WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, track_id)
    QUALIFY lead(event_ts) OVER history <= event_ts + INTERVAL 30 MINUTE)
SELECT from_track_id, to_track_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners,
       transitions / sum(transitions) OVER (PARTITION BY from_track_id) AS probability
FROM moves GROUP BY from_track_id, to_track_id"""


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track-to-track transition probabilities for autoplay."""
    return behaviour.compute_track_transitions(read_events(spark, data_dir))


CONCURRENT_ACCOUNT_USE_SQL = f"""
WITH {LISTENS_CTE}, levels AS (
    SELECT user_id, day, sum(change) OVER history AS level, lead(at_ms) OVER history - at_ms AS held_ms
    FROM (SELECT user_id, day, from_ms AS at_ms, 1 AS change FROM listens
          UNION ALL SELECT user_id, day, to_ms, -1 FROM listens)
    WINDOW history AS (PARTITION BY user_id, day ORDER BY at_ms))
SELECT user_id, day, max(level)::INT AS peak_listens, sum(held_ms)::BIGINT AS overlap_ms, addresses
FROM levels
JOIN (SELECT user_id, event_ts::DATE AS day, count(DISTINCT ipv4) AS addresses FROM user_events GROUP BY ALL)
USING (user_id, day) WHERE level >= 2 GROUP BY user_id, day, addresses"""


def concurrent_account_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an account had concurrent listens."""
    return behaviour.find_shared_account_days(read_events(spark, data_dir))


LOOPED_PLAY_SUSPECTS_SQL = f"""
WITH {STARTS_CTE}, bursts AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS track_starts,
           count(*) OVER (PARTITION BY user_id, track_id ORDER BY epoch_us(event_ts)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS burst
    FROM starts)
SELECT user_id, track_id, max(burst) AS max_burst, first(event_ts ORDER BY burst DESC, event_ts) AS burst_ts,
       count(*) AS starts, count(*) / track_starts AS track_share
FROM bursts GROUP BY user_id, track_id, track_starts HAVING max_burst >= 20"""


def looped_play_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that repeatedly play the same track within an hour, which inflates charts."""
    return behaviour.find_repeat_play_bursts(read_events(spark, data_dir))


def detect_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's bot score, with reasons, from its timing, repetition and device usage."""
    return compute_bot_scores(
        read_events(spark, data_dir), read_input(spark, data_dir, "user_profiles")
    )
