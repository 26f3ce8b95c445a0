"""Streaming query runner and shared streaming transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playmart.functions.times import HOUR_US, micros_between
from playmart.schemas import conform_to_schema
from playmart.session import session_settings
from playmart.sources.files import Folder
from playmart.sources.parquet import create_empty_df

MAX_BATCH_ROWS = 2_000_000_000
MAX_CLOCK_SKEW_HOURS = 72
# In landing order, an event that is 72 hours late can follow one from a clock that is 72 hours ahead.
WATERMARK_DELAY = f"{2 * MAX_CLOCK_SKEW_HOURS + 1} hours"

# Keep state on executor disk rather than on the heap, unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, working directory and trigger of a streaming query.

    Without ``every``, the query processes the available data and stops. With an interval such as '1 minute', it
    keeps polling for new data. A later run with the same ``path`` resumes from the checkpoint. ``batch_rows``
    limits the batch size of streams that run in landing order.
    """

    spark: SparkSession
    path: str
    every: str | None = None
    batch_rows: int = MAX_BATCH_ROWS

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def carry_over(
        self,
        batch_id: int,
        schema: StructType,
        update_state: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``update_state`` to the previous batch's state, then write and return the result.

        State alternates between two directories, so a replayed batch starts from the same state.
        """
        previous_dir, current_dir = (
            self.folder(f"carried/{version % 2}")
            for version in (batch_id - 1, batch_id)
        )
        previous_state = (
            self.spark.read.schema(schema).parquet(previous_dir.uri)
            if batch_id
            else create_empty_df(previous_dir, schema)
        )
        conform_to_schema(update_state(previous_state), schema).write.parquet(
            current_dir.uri, mode="overwrite"
        )
        return self.spark.read.schema(schema).parquet(current_dir.uri)

    def run(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        """Start the streaming query and wait for it to terminate."""
        defaults = {**STATE_SETTINGS, **(settings or {})}
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with session_settings(self.spark, missing_settings):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def filter_timely_events(events: DataFrame) -> DataFrame:
    """Return the events whose event time is within 72 hours of their landing time.

    The filter is stateless, so unlike a watermark it doesn't depend on batch boundaries. When a stream is in
    landing order, no row that passes the filter falls behind a watermark of ``WATERMARK_DELAY``.
    """
    return events.filter(
        F.abs(micros_between("event_ts", "landed_at")) <= MAX_CLOCK_SKEW_HOURS * HOUR_US
    )


def first_deliveries(rows: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Deduplicate a stream. With ``forget_after``, a watermark on ``event_ts`` bounds the state.

    Streaming deduplication has no map-side combine, so all copies of a heavily duplicated row would be shuffled
    to one task. To avoid that skew, duplicates are dropped within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduped = rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())
    return (
        locally_deduped.withWatermark("event_ts", forget_after)
        if forget_after
        else locally_deduped
    ).dropDuplicates()
