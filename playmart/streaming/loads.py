"""Streaming loads for the event log and the fact table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from playmart.functions.times import utc_date
from playmart.operators.events import validate_records
from playmart.operators.plays import play_facts
from playmart.operators.skew import skew_join, prefilter_by_keys
from playmart.plans.facts import write_facts, read_dimensions
from playmart.plans.log_upkeep import QUARANTINE_RECORDS
from playmart.schemas import (
    BIGINT,
    DATE,
    EVENT_SCHEMA,
    FCT_TRACKPLAYS,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from playmart.sources.event_log import EventLog, collect_event_dates
from playmart.sources.files import Folder
from playmart.sources.parquet import PartitionedDataset
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamRun

REJECTED_STREAM_RECORDS = Table(
    "quarantine_stream_records",
    columns(QUARANTINE_RECORDS.schema, batch_id=BIGINT),
    partition="batch_id",
)

# Events are paired only within a day and a ``listening`` key (user, track). The struct makes joins null-safe.
_LISTENING = columns(listening=columns(user_id=STRING, track_id=STRING))
_PAIRED_FIELDS = columns(
    user_id=STRING, track_id=STRING, event_ts=TIMESTAMP, event_name=STRING
)


class DailyBatchStore:
    """Stream data partitioned by ``run_date`` and ``batch_id``. A replayed batch overwrites its own partitions."""

    def __init__(self, folder: Folder, schema: StructType):
        self._files = PartitionedDataset(
            folder,
            columns(schema, run_date=DATE, batch_id=BIGINT),
            ["run_date", "batch_id"],
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        self._files.replace(df.withColumn("batch_id", lit(batch_id)))

    def days(self, batch_id: int) -> list[date]:
        """Return the sorted dates for which a batch has rows."""
        partition_paths = self._files.folder.find(f"run_date=*/batch_id={batch_id}")
        return sorted(
            date.fromisoformat(path.split("/")[0].partition("=")[2])
            for path in partition_paths
        )

    def read(self, days: Iterable[date]) -> DataFrame:
        return self._files.read(map(self._files.partition, days))


def ingest_batch(
    log: EventLog, warehouse: Warehouse, records: DataFrame, batch_id: int
) -> None:
    """Append a batch's valid events that are not already in the log, and quarantine its invalid records."""
    with scratch_scope():
        validated = materialize(validate_records(records))
        warehouse.put_batch(
            REJECTED_STREAM_RECORDS, validated.filter("reasons != ''"), batch_id
        )
        valid_events = validated.filter("reasons = ''").select(*EVENT_SCHEMA.names)
        log.recover()
        existing_events = prefilter_by_keys(
            log.read(collect_event_dates(valid_events)), valid_events, "event_id"
        )
        log.append(
            valid_events.distinct().join(
                existing_events, EVENT_SCHEMA.names, "left_anti"
            )
        )


def ingest_stream(
    records: DataFrame, log: EventLog, warehouse: Warehouse, run: StreamRun
) -> None:
    """Parse, validate and deduplicate a stream of player messages into the log.

    Each batch is deduplicated against the log itself, reading only the affected days. There is no lateness limit
    or growing streaming state, and a replayed batch appends only what the interrupted attempt did not write.
    """
    run.run(records.writeStream.foreachBatch(partial(ingest_batch, log, warehouse)))


def run_fact_stream(events: DataFrame, warehouse: Warehouse, run: StreamRun) -> None:
    """Incrementally update the play facts from a stream of events, which may arrive out of order.

    A late event can change how adjacent events are paired, but only for its own day, user and track. Each batch
    recomputes just those keys. Other facts for the affected days are copied from the batches that produced them.
    """
    event_store = DailyBatchStore(run.folder("events"), _PAIRED_FIELDS)
    fact_store = DailyBatchStore(
        run.folder("facts"), columns(_LISTENING, FCT_TRACKPLAYS.schema)
    )
    revision_store = DailyBatchStore(run.folder("revisions"), _LISTENING)
    user_track_key = struct("user_id", "track_id")
    join_keys = ["run_date", "listening"]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_store.add(batch_df.withColumn("run_date", utc_date("event_ts")), batch_id)
        if not (days := event_store.days(batch_id)):
            return
        stored = event_store.read(days).withColumn("listening", user_track_key)
        new_events = stored.filter(col("batch_id") == batch_id)
        prior_events = stored.filter(col("batch_id") < batch_id)
        with scratch_scope():
            changed_keys = new_events.select(*join_keys).distinct()
            affected_events = materialize(
                skew_join(
                    prefilter_by_keys(prior_events, new_events, *join_keys),
                    changed_keys,
                    join_keys,
                    "left_semi",
                )
            )
            revision_store.add(affected_events.select(*join_keys).distinct(), batch_id)
            facts = play_facts(
                new_events.unionByName(affected_events),
                *read_dimensions(warehouse),
                listening=user_track_key,
            )
            fact_store.add(facts, batch_id)
            latest_revisions = materialize(
                revision_store.read(days)
                .groupBy(*join_keys)
                .agg(F.max("batch_id").alias("revised_in"))
            )
            current_facts = skew_join(
                fact_store.read(days), latest_revisions, join_keys, "left"
            ).filter("(batch_id < revised_in) IS NOT TRUE")
            write_facts(
                warehouse,
                current_facts.select("run_date", *FCT_TRACKPLAYS.schema.names),
                days,
            )

    timestamped_events = events.filter("event_ts IS NOT NULL").select(
        *_PAIRED_FIELDS.names
    )
    run.run(timestamped_events.writeStream.foreachBatch(load_batch))
