"""Streaming queries. Each job runs until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.facts import read_facts
from playmart.queries.sql_terms import (
    EVENT_FIELDS,
    FACTS_CTE,
    PROFILE_FIELDS,
    STARTS_CTE,
    VALID_MESSAGES_CTE,
)
from playmart.queries.trial import (
    configure_json_parsing,
    create_warehouse_with_dimensions,
    create_scratch_log,
    create_stream_run,
    create_scratch_warehouse,
)
from playmart.sources.inputs import read_input, stream_input, waiting_events
from playmart.sources.scratch import make_scratch_path
from playmart.streaming import activity, loads, upserts

_TIMELY = """timely AS (
    SELECT * FROM user_events WHERE abs(epoch_us(landed_at) - epoch_us(event_ts)) <= 72 * 3600000000
), timely_starts AS (
    SELECT DISTINCT user_id, track_id, event_ts FROM timely
    WHERE event_name = 'play' AND user_id IS NOT NULL AND track_id IS NOT NULL)"""


STREAM_EVENT_INGEST_SQL = f"""
WITH {VALID_MESSAGES_CTE}
SELECT DISTINCT {EVENT_FIELDS}, year(event_ts)::INT AS event_year, month(event_ts)::INT AS event_month,
       day(event_ts)::INT AS event_day
FROM valid_messages"""


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid, deduplicated player messages into an empty event log and return its contents."""
    event_log = create_scratch_log(spark)
    records = stream_input(configure_json_parsing(spark), data_dir, "event_records")
    loads.ingest_stream(
        records, event_log, create_scratch_warehouse(spark), create_stream_run(spark)
    )
    return event_log.read()


STREAM_TRACKPLAY_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * EXCLUDE (run_date) FROM facts"


def stream_trackplay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table from the event stream and return the final facts."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    loads.run_fact_stream(
        stream_input(spark, data_dir, "user_events"),
        warehouse,
        create_stream_run(spark),
    )
    return read_facts(warehouse).drop("run_date")


STREAM_TRENDING_TRACKS_SQL = f"""
WITH {_TIMELY}
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id)::INT AS position,
       track_id, count(*) AS starts
FROM (SELECT track_id, to_timestamp((epoch_us(event_ts) // 21600000000 - unnest(range(4))) * 21600) AS window_start
      FROM timely_starts)
GROUP BY window_start, track_id QUALIFY position <= 10"""


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trending tracks stream and return the stored top ten for each sliding 24-hour window."""
    warehouse = create_scratch_warehouse(spark)
    activity.follow_trends(
        waiting_events(spark, data_dir), warehouse, create_stream_run(spark)
    )
    return warehouse.read(activity.TRENDING_TRACKS)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {_TIMELY}, marked AS (
    SELECT *, (event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE)
              IS NOT TRUE AS opens
    FROM (SELECT DISTINCT {EVENT_FIELDS} FROM timely WHERE user_id IS NOT NULL))
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(*) FILTER (event_name = 'play') AS plays
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM marked)
GROUP BY user_id, session_no"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity sessions, including those still open when the stream ends."""
    warehouse = create_scratch_warehouse(spark)
    activity.follow_sessions(
        waiting_events(spark, data_dir), warehouse, create_stream_run(spark)
    )
    return activity.all_sessions(warehouse)


STREAM_UNFINISHED_PLAYS_SQL = f"""
WITH {_TIMELY}
SELECT user_id, track_id, event_ts AS play_ts FROM timely_starts play
WHERE NOT EXISTS (
    FROM timely later
    WHERE later.event_name = 'stop' AND later.user_id = play.user_id AND later.track_id = play.track_id
      AND later.event_ts BETWEEN play.event_ts AND play.event_ts + INTERVAL 60 MINUTE)"""


def stream_unfinished_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with no matching stop within an hour, which suggests a player crash or lost events."""
    warehouse = create_scratch_warehouse(spark)
    activity.watch_unfinished_plays(
        waiting_events(spark, data_dir), warehouse, create_stream_run(spark)
    )
    return activity.unfinished_plays(warehouse)


STREAM_LISTENER_TOTALS_SQL = f"""
WITH {STARTS_CTE}
SELECT user_id, year(day)::INT AS year, count(*) AS starts, count(DISTINCT track_id) AS tracks,
       count(DISTINCT day) AS active_days, max(event_ts) AS last_ts,
       first(track_id ORDER BY event_ts DESC, track_id DESC) AS last_track_id
FROM starts GROUP BY 1, 2"""


def stream_listener_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listener totals stream and return each listener's year-to-date counts and latest track."""
    path = make_scratch_path(spark, "listener-totals")
    upserts.run_listener_totals_stream(
        stream_input(spark, data_dir, "user_events"), path, create_stream_run(spark)
    )
    return upserts.listener_totals(spark, path)


STREAM_PROFILE_UPSERTS_SQL = f"""
SELECT user_id, {PROFILE_FIELDS}, changed_at FROM (FROM profile_updates UNION ALL BY NAME FROM user_profiles)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
        AND change_type IS DISTINCT FROM 'close'"""


def stream_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account change stream into the stored profiles and return the open accounts."""
    path = make_scratch_path(spark, "accounts")
    profiles = read_input(spark, data_dir, "user_profiles")
    upserts.run_account_upsert_stream(
        profiles,
        stream_input(spark, data_dir, "profile_updates"),
        path,
        create_stream_run(spark),
    )
    return upserts.read_open_accounts(spark, path)
