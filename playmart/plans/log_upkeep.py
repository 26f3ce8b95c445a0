"""Ingestion, validation and compaction jobs for the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.functions.dice import DEFAULT_SEED
from playmart.functions.times import utc_date
from playmart.operators.events import (
    HISTORY_FRACTION,
    validate_events,
    validate_records,
    deduplicate_events,
    sample_listeners,
    with_ingest_outcome,
)
from playmart.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    INPUT_SCHEMAS,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from playmart.sources.event_log import EventLog
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

VALID_EVENTS = Table("valid_events", EVENT_SCHEMA)
SAMPLED_EVENTS = Table("sampled_events", EVENT_SCHEMA)
QUARANTINE_EVENTS = Table("quarantine_events", columns(EVENT_SCHEMA, reasons=STRING))
QUARANTINE_RECORDS = Table(
    "quarantine_records", columns(INPUT_SCHEMAS["event_records"], reasons=STRING)
)
COMPACTED_EVENT_SCHEMA = columns(
    EVENT_SCHEMA, first_landed_at=TIMESTAMP, deliveries=BIGINT
)


def validate_and_write_events(events: DataFrame, warehouse: Warehouse) -> None:
    """Write valid events, and quarantine invalid ones with their rejection reasons."""
    validated = validate_events(events)
    warehouse.replace(VALID_EVENTS, validated.filter("reasons = ''"))
    warehouse.replace(
        QUARANTINE_EVENTS, validated.filter("reasons != ''").hint("rebalance")
    )


def write_listener_sample(
    events: DataFrame,
    warehouse: Warehouse,
    fraction: float = HISTORY_FRACTION,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write the full event history for a sample of users, so play and stop events stay paired."""
    warehouse.replace(SAMPLED_EVENTS, sample_listeners(events, fraction, seed))


def ingest_records(
    records: DataFrame, log: EventLog, warehouse: Warehouse
) -> DataFrame:
    """Append valid records with new event ids to the log and return each record's ``outcome``.

    Records are deduplicated against the log itself, so a rerun after a failure appends only the missing events.
    """
    log.recover()
    validated = materialize(validate_records(records))
    rejected = validated.filter("reasons != ''")
    warehouse.append_new(QUARANTINE_RECORDS, rejected, "record_id")
    valid_events = validated.filter("reasons = ''").select(
        "record_id", *EVENT_SCHEMA.names
    )
    classified = materialize(with_ingest_outcome(valid_events, log.read()))
    log.append(classified.filter("outcome = 'inserted'"))
    return classified.select(
        "record_id", "outcome", "event_id", utc_date("event_ts").alias("event_date")
    ).unionByName(
        rejected.select("record_id", lit("rejected").alias("outcome")),
        allowMissingColumns=True,
    )


def compact_log(
    log: EventLog, start_date: date | None = None, end_date: date | None = None
) -> None:
    """Deduplicate the log and compact its files in place, optionally limited to a date range.

    The rewrite is journaled, so a failure partway through loses no data.
    """
    log = EventLog(log.spark, log.path, COMPACTED_EVENT_SCHEMA)
    log.recover()
    days = (
        [day for day in log.days() if (start_date or day) <= day <= (end_date or day)]
        if start_date or end_date
        else None
    )
    log.rewrite_days(deduplicate_events(log.read(days)))


def compact_deliveries(deliveries: DataFrame, path: str) -> EventLog:
    """Deduplicate landed events into a log at ``path``, using as few files per partition as its size allows.

    The source is never modified, so a failure partway through loses no data. Raises ``ValueError`` if the target
    log is the source of ``deliveries`` or contains events missing from it.
    """
    log = EventLog(deliveries.sparkSession, path, COMPACTED_EVENT_SCHEMA)
    if log.feeds(deliveries):
        raise ValueError(
            f"{log.path} holds the events to compact; choose another location"
        )
    log.recover()
    if (
        not log.read()
        .select(*EVENT_SCHEMA.names)
        .subtract(deliveries.select(*EVENT_SCHEMA.names))
        .isEmpty()
    ):
        raise ValueError(
            f"{log.path} holds events that the deliveries lack; compact it in place instead"
        )
    log.replace(
        deduplicate_events(
            deliveries.selectExpr(
                "*", "landed_at AS first_landed_at", "1L AS deliveries"
            )
        )
    )
    return log
