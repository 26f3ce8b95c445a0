"""Streaming upserts that maintain one row per key: current accounts and yearly listener totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofyear, expr, lit, max_by, struct, when
from pyspark.sql.types import StructType

from playmart.functions.times import utc_date
from playmart.operators.accounts import normalize_account_updates
from playmart.operators.plays import filter_play_events
from playmart.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    PROFILE_SCHEMA,
    PROFILE_RENAMES,
    STRING,
    TIMESTAMP,
    columns,
    conform_to_schema,
)
from playmart.sources.files import Folder
from playmart.sources.parquet import PartitionedDataset, SnapshotDataset
from playmart.streaming.runner import StreamRun, first_deliveries

FOLD_EVERY = 16

ACCOUNT_STATE = columns(
    columns(user_id=STRING),
    PROFILE_SCHEMA,
    changed_at=TIMESTAMP,
    update_id=BIGINT,
    is_closed=BOOLEAN,
)
LISTENER_TOTALS = columns(
    user_id=STRING,
    year=INT,
    starts=BIGINT,
    tracks=BIGINT,
    active_days=BIGINT,
    last_ts=TIMESTAMP,
    last_track_id=STRING,
)


class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest version.

    A batch writes only its changed rows. Every ``fold_every`` batches, the changes are compacted into the base
    snapshot, so full rewrites are rare and a read merges a bounded number of batches. Upserts are idempotent,
    and an older row never overwrites a newer one.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: list[str],
        version: list[str],
        fold_every: int = FOLD_EVERY,
    ):
        self.schema = schema
        self.key = key
        self.version = version
        self.fold_every = fold_every
        self._base = SnapshotDataset(folder / "base", schema)
        self._changes = PartitionedDataset(
            folder / "changes", columns(schema, slot=INT), ["slot"]
        )

    def start_with(self, df: DataFrame) -> None:
        """Initialize the base snapshot, unless it already exists."""
        if not self._base.version():
            self._base.publish(df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        slot = batch_id % self.fold_every
        if slot == 0 and self._changes.partitions():
            self._base.publish(self.read())
        changes = self._newest(conform_to_schema(df, self.schema)).withColumn(
            "slot", lit(slot)
        )
        self._changes.replace(changes, is_balanced=True)

    def read(self) -> DataFrame:
        changes = self._changes.read().drop("slot")
        # Each batch is deduplicated by key on write, so a single batch needs no merge.
        if not self._base.version() and len(self._changes.partitions()) == 1:
            return changes
        return self._newest(self._base.read().unionByName(changes))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), struct(*self.version))
        return df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")


def _get_account_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        Folder(spark, path), ACCOUNT_STATE, ["user_id"], ["changed_at", "update_id"]
    )


def run_account_upsert_stream(
    profiles: DataFrame, updates: DataFrame, path: str, run: StreamRun
) -> None:
    """Upsert a stream of account changes into the table at ``path``, which is initialized from ``profiles``.

    Closing an account deletes its profile and leaves a tombstone, so an older change that arrives late is ignored.
    """
    table = _get_account_table(run.spark, path)
    initial_metadata = {
        "changed_at": lit(None),
        "update_id": lit(None),
        "is_closed": lit(False),
    }
    table.start_with(
        profiles.withColumnsRenamed(PROFILE_RENAMES).withColumns(initial_metadata)
    )
    null_if_closed = {
        name: when(~col("is_closed"), col(name)) for name in PROFILE_SCHEMA.names
    }
    run.run(
        normalize_account_updates(updates)
        .withColumns(null_if_closed)
        .writeStream.foreachBatch(table.upsert)
    )


def read_open_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Return the open accounts as of the latest processed batch."""
    return (
        _get_account_table(spark, path)
        .read()
        .filter("NOT is_closed")
        .drop("update_id", "is_closed")
    )


def _get_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        Folder(spark, path), LISTENER_TOTALS, ["user_id", "year"], ["starts"]
    )


def run_listener_totals_stream(events: DataFrame, path: str, run: StreamRun) -> None:
    """Maintain each user's yearly starts, distinct tracks, active days and last track in the table at ``path``.

    Each start is deduplicated with and without its timestamp, giving the distinct starts and distinct tracks.
    Active days are stored as a bitmap. Counts are therefore exact and state rows stay a fixed size, however much
    a user plays. There is no watermark, so late events are always accepted and starts are never evicted from state.
    """
    day_bitmaps = (
        f"bit_or(if(day_no div 64 = {word}, shiftleft(1L, day_no % 64), 0))"
        for word in range(6)
    )
    start_struct = "struct(event_ts AS last_ts, track_id AS last_track_id)"
    totals = (
        filter_play_events(events)
        .selectExpr(
            "user_id",
            "track_id",
            "year(day) AS year",
            "explode(array(event_ts, NULL)) AS event_ts",
        )
        .transform(first_deliveries)
        .withColumn("day_no", dayofyear(utc_date("event_ts")))
        .groupBy("user_id", "year")
        .agg(
            expr("count(event_ts) AS starts"),
            expr("count_if(event_ts IS NULL) AS tracks"),
            expr(" + ".join(f"bit_count({bitmap})" for bitmap in day_bitmaps)).alias(
                "active_days"
            ),
            # A row with a null timestamp is never the latest start, so keep its track id out of the shuffle.
            expr(f"max({start_struct}) FILTER (WHERE event_ts IS NOT NULL) AS last"),
        )
        .select("*", "last.*")
    )
    run.run(
        totals.writeStream.outputMode("update").foreachBatch(
            _get_totals_table(run.spark, path).upsert
        )
    )


def listener_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the listener totals as of the latest processed batch."""
    return _get_totals_table(spark, path).read()
