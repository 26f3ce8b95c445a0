"""Jobs that load the fact tables. Each day is overwritten in full, so a load can be retried after any failure."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.functions.times import date_from_key, key_of, utc_date, within_days
from playmart.operators.events import build_event_facts, fact_rejection_reasons
from playmart.operators.plays import play_facts
from playmart.schemas import (
    BIGINT,
    DATE,
    DIM_TRACKS,
    DIM_USERS,
    EVENT_SCHEMA,
    FCT_TRACKPLAYS,
    FCT_UNDATED_TRACKPLAYS,
    INT,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from playmart.session import run_concurrently
from playmart.sources.event_log import EventLog
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse

FCT_USER_EVENTS = Table(
    "fct_user_events",
    columns(
        event_id=STRING,
        event_ts=TIMESTAMP,
        event_name=STRING,
        user_dim_id=BIGINT,
        ipv4=STRING,
        user_agent=STRING,
        track_dim_id=BIGINT,
        event_date=INT,
    ),
    partition="event_date",
)
QUARANTINE_EVENT_FACTS = Table(
    "quarantine_event_facts", columns(EVENT_SCHEMA, reasons=STRING)
)
LOAD_PROGRESS = Table("fact_load_progress", columns(day=DATE, version=BIGINT))


class MissingInput(LookupError):
    """Raised when a load's required input is not yet available. Nothing has been written."""


def read_required_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a dimension, raising if it is not loaded to avoid overwriting valid rows with an empty result."""
    if not warehouse.is_loaded(table):
        raise MissingInput(f"{warehouse.database}.{table.name} has not been loaded")
    return warehouse.read(table)


def read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the user and track dimensions."""
    return read_required_table(warehouse, DIM_USERS), read_required_table(
        warehouse, DIM_TRACKS
    )


def overwrite_fact_partitions(
    warehouse: Warehouse, events: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite fact partitions from ``events``, which must hold complete days. Clear any ``days`` with no facts."""
    write_facts(warehouse, play_facts(events, *read_dimensions(warehouse)), days)


def write_facts(warehouse: Warehouse, facts: DataFrame, days: Sequence[date]) -> None:
    """Write ``facts``, overwriting the partitions for their run dates and for ``days``.

    Facts are cached so they are computed once for both tables, and each row is written once. Cached partitions
    are recomputed if an executor is lost.
    """
    is_dated = col("play_start_date_dim_id").isNotNull()
    facts.persist()
    try:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                FCT_TRACKPLAYS, facts.filter(is_dated), map(key_of, days)
            ),
            lambda: warehouse.replace_partitions(
                FCT_UNDATED_TRACKPLAYS, facts.filter(~is_dated), days
            ),
        )
    finally:
        facts.unpersist()


def read_facts(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Read dated and undated facts with their ``run_date``, optionally filtered to one day's load."""
    dated = warehouse.read(FCT_TRACKPLAYS)
    undated = warehouse.read(FCT_UNDATED_TRACKPLAYS)
    if day:
        dated = dated.filter(col("play_start_date_dim_id") == key_of(day))
        undated = undated.filter(col("run_date") == day)
    dated = dated.select(
        date_from_key(col("play_start_date_dim_id")).alias("run_date"), "*"
    )
    return dated.unionByName(undated, allowMissingColumns=True)


def load_day(log: EventLog, warehouse: Warehouse, day: date) -> None:
    """Load facts from one daily partition of the event log."""
    if not log.has_day(day):
        raise MissingInput(f"the event log at {log.path} has no folder for {day}")
    overwrite_fact_partitions(warehouse, log.read_day(day), [day])


def backfill(
    events: DataFrame,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Load all days from ``start_date`` through ``end_date`` in one pass, with the same result as one load per day.

    An omitted bound defaults to the earliest or latest event date. Partitions outside the range are unchanged.
    """
    if start_date and end_date and start_date > end_date:
        raise ValueError(
            f"the range can't start on {start_date}, after its end on {end_date}"
        )
    if start_date or end_date:
        events = events.filter(
            within_days("event_ts", start_date or date.min, end_date or date.max)
        )
    # The event date range is only needed to clear existing partitions that no longer have facts.
    if (existing_days := _list_fact_days(warehouse)) and not (start_date and end_date):
        earliest, latest = events.agg(
            utc_date(F.min("event_ts")), utc_date(F.max("event_ts"))
        ).first()
        start_date, end_date = (
            start_date or earliest or date.max,
            end_date or latest or date.min,
        )
    overwrite_fact_partitions(
        warehouse,
        events,
        [day for day in existing_days if start_date <= day <= end_date],
    )


def _list_fact_days(warehouse: Warehouse) -> list[date]:
    days = set()
    for value in warehouse.partition_values(
        FCT_TRACKPLAYS
    ) + warehouse.partition_values(FCT_UNDATED_TRACKPLAYS):
        # Both yyyyMMdd keys and run dates are ISO formats, but migrated facts may have invalid date keys.
        with suppress(ValueError):
            days.add(date.fromisoformat(value.zfill(8)))
    return sorted(days)


def backfill_log(
    log: EventLog,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Backfill from the event log, reading only partitions in the range. The default range spans all partitions."""
    if not (days := log.days()):
        raise MissingInput(f"the event log at {log.path} has no days")
    start_date = start_date or days[0]
    end_date = end_date or days[-1]
    backfill(log.read_range(start_date, end_date), warehouse, start_date, end_date)


def load_changed_days(log: EventLog, warehouse: Warehouse) -> list[date]:
    """Rebuild facts for log partitions whose files have changed since the last call, and return their dates.

    The log is the only source, so the result matches a full load regardless of how events were ingested. Partition
    versions are captured before reading and saved after writing, so the next call picks up failed loads and later appends.
    """
    log.recover()
    if not log.days():
        return []
    with scratch_scope():
        versions = materialize(log.day_versions())
        if changed_days := sorted(
            row.day
            for row in versions.subtract(warehouse.read(LOAD_PROGRESS)).collect()
        ):
            overwrite_fact_partitions(warehouse, log.read(changed_days), changed_days)
            warehouse.replace(LOAD_PROGRESS, versions)
    return changed_days


def load_event_fact_table(events: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the event fact table, quarantining events that violate its column constraints."""
    validated = events.withColumn("reasons", fact_rejection_reasons())
    warehouse.replace(
        FCT_USER_EVENTS,
        build_event_facts(
            validated.filter("reasons = ''"), *read_dimensions(warehouse)
        ),
    )
    warehouse.replace(
        QUARANTINE_EVENT_FACTS, validated.filter("reasons != ''").hint("rebalance")
    )
