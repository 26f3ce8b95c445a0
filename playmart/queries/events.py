"""Queries for event log scans, ingestion, validation and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playmart.functions.times import utc_midnight
from playmart.operators.events import parse_records
from playmart.plans.log_upkeep import (
    QUARANTINE_EVENTS,
    SAMPLED_EVENTS,
    VALID_EVENTS,
    compact_deliveries,
    ingest_records,
    validate_and_write_events,
    write_listener_sample,
)
from playmart.queries.sql_terms import EVENT_FIELDS, MESSAGES_CTE, VALID_MESSAGES_CTE
from playmart.queries.trial import (
    CUTOFF,
    RUN_DATE,
    configure_json_parsing,
    create_scratch_log,
    create_scratch_warehouse,
)
from playmart.schemas import EVENT_SCHEMA
from playmart.sources.event_log import with_day_columns
from playmart.sources.inputs import read_events, read_input
from playmart.sources.scratch import make_scratch_path

EVENT_PARTITION_COLUMNS_SQL = f"""
SELECT {EVENT_FIELDS}, year(event_ts)::INT AS event_year, month(event_ts)::INT AS event_month,
       day(event_ts)::INT AS event_day
FROM user_events"""


def event_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month and day partition columns to each event."""
    return with_day_columns(read_events(spark, data_dir).select(*EVENT_SCHEMA.names))


APPEND_EVENT_LOG_SQL = EVENT_PARTITION_COLUMNS_SQL


def append_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events to an empty log in two batches, split on ``landed_at`` at the cutoff, and read it back."""
    log = create_scratch_log(spark)
    events = read_events(spark, data_dir)
    is_before_cutoff = col("landed_at") < utc_midnight(CUTOFF)
    log.append(events.filter(is_before_cutoff))
    log.append(events.filter(~is_before_cutoff))
    return log.read()


SCAN_EVENT_DAY_SQL = (
    f"SELECT {EVENT_FIELDS} FROM user_events WHERE event_ts::DATE = '{RUN_DATE}'"
)


def scan_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events to a log and read back the run date's partition without scanning the others."""
    log = create_scratch_log(spark)
    log.append(read_events(spark, data_dir))
    return log.read_day(RUN_DATE)


CONFORM_EVENTS_SQL = f"WITH {MESSAGES_CTE} SELECT * FROM messages"


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw player message into the seven typed fields of the event schema."""
    records = read_input(configure_json_parsing(spark), data_dir, "event_records")
    return parse_records(records).select("record_id", "parsed", *EVENT_SCHEMA.names)


VALIDATE_EVENTS_SQL = f"""
SELECT {EVENT_FIELDS}, reasons = '' AS is_valid, reasons
FROM (SELECT *, concat_ws(',',
          if(event_id || event_ts || event_name || ipv4 || user_id || user_agent || track_id IS NULL,
             'missing_field', NULL),
          if(event_name NOT IN ('play', 'stop'), 'bad_event_name', NULL),
          if(NOT regexp_full_match(user_id, '[0-9a-fA-F]{{22}}'), 'bad_user_id', NULL)) AS reasons
      FROM user_events)"""


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events, quarantine invalid ones, and read both back with any rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    validate_and_write_events(read_events(spark, data_dir), warehouse)
    valid_events = warehouse.read(VALID_EVENTS).selectExpr(
        "*", "true AS is_valid", "'' AS reasons"
    )
    return valid_events.unionByName(
        warehouse.read(QUARANTINE_EVENTS).selectExpr("*", "false AS is_valid")
    )


def sample_listener_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full event history for a 10% sample of users, and return each user's event count and time range."""
    warehouse = create_scratch_warehouse(spark)
    write_listener_sample(read_events(spark, data_dir), warehouse)
    return (
        warehouse.read(SAMPLED_EVENTS)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


INGEST_EVENT_RECORDS_SQL = f"""
WITH {VALID_MESSAGES_CTE}
SELECT record_id,
       CASE WHEN event_id IS NULL THEN 'rejected'
            WHEN event_id IN (SELECT event_id FROM user_events) THEN 'known'
            WHEN record_id > min(record_id) OVER (PARTITION BY event_id) THEN 'repeat'
            ELSE 'inserted' END AS outcome,
       event_id, event_ts::DATE AS event_date
FROM event_records LEFT JOIN valid_messages USING (record_id)"""


def ingest_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending player messages into a copy of the event log and return each record's ingestion outcome."""
    log = create_scratch_log(spark)
    log.append(read_events(spark, data_dir))
    return ingest_records(
        read_input(configure_json_parsing(spark), data_dir, "event_records"),
        log,
        create_scratch_warehouse(spark),
    )


COMPACT_EVENT_LOG_SQL = f"""
SELECT {EVENT_FIELDS}, min(landed_at) AS first_landed_at, count(*) AS deliveries FROM user_events GROUP BY ALL"""


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events into a new log and read it back."""
    log = compact_deliveries(
        read_events(spark, data_dir), make_scratch_path(spark, "log")
    )
    return log.read().select(*log.schema.names)
