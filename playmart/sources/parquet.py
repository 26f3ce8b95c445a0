"""Crash-safe writes to plain Parquet datasets."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playmart.schemas import conform_to_schema
from playmart.session import session_settings
from playmart.sources.files import Folder
from playmart.sources.scratch import materialize

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a file costs more than writing a small partition, so keep small partitions spread across tasks.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that commits only the files written by its own tasks.

    By default, all writes to a folder share a staging directory, so an append would also commit files
    left by a killed attempt and duplicate those rows.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def create_empty_df(folder: Folder, schema: StructType) -> DataFrame:
    return folder.spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class SnapshotDataset:
    """A dataset that is replaced atomically. A new snapshot may be derived from the current one.

    Writes alternate between two slots. Each version is written to the inactive slot and committed by a marker file.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        markers = self.folder.find("slot-*/_version-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def live_folder(self) -> Folder:
        return self._slot(self.version()).create()

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            self.live_folder().uri
        )

    def publish(self, df: DataFrame) -> None:
        version = self.version() + 1
        inactive_slot = self._slot(version)
        conform_to_schema(df, self.schema).write.parquet(
            inactive_slot.uri, mode="overwrite"
        )
        inactive_slot.mark(f"_version-{version}")

    def forget_previous(self) -> None:
        """Purge the previous version by overwriting it with an empty DataFrame."""
        create_empty_df(self.folder, self.schema).write.parquet(
            self._slot(self.version() + 1).uri, mode="overwrite"
        )

    def _slot(self, version: int) -> Folder:
        return self.folder / f"slot-{version % 2}"


class PartitionedDataset:
    """A dataset with Hive-style partitions, each identified by its relative path, such as ``year=2024``.

    Writes are rebalanced: a small partition gets one file and a large one is split across many tasks.
    """

    def __init__(self, folder: Folder, schema: StructType, partition_by: Sequence[str]):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)

    def partition(self, *values: object) -> str:
        """Build a partition path from numeric or date values of the leading partition columns."""
        pairs = zip(self.partition_by, values)
        return "/".join(
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in pairs
        )

    def partitions(self) -> list[str]:
        return self.folder.find("/".join(f"{column}=*" for column in self.partition_by))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole dataset, or only the given partitions without listing the others."""
        reader = self.folder.spark.read.schema(self.schema)
        if partitions is None:
            return (
                reader.parquet(self.folder.uri)
                if self.folder.holds("")
                else self._no_rows()
            )
        paths = [
            f"{self.folder.uri}/{name}"
            for name in partitions
            if self.folder.holds(name)
        ]
        return (
            reader.option("basePath", self.folder.uri).parquet(*paths)
            if paths
            else self._no_rows()
        )

    def row_counts(self) -> DataFrame:
        """Return the current row ``count`` for each partition, read from the Parquet footers."""
        with session_settings(self.folder.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            return materialize(self.read().groupBy(*self.partition_by).count())

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._write(self._balanced(df), "append")

    def replace(
        self, df: DataFrame, partitions: Iterable[str] = (), is_balanced: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows.

        Set ``is_balanced`` to skip the shuffle when ``df`` is already well distributed.
        """
        self.recover()
        self._replace(df if is_balanced else self._balanced(df), partitions)

    def rewrite(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite partitions like ``replace`` when ``df`` is derived from those same partitions.

        Rows are written to a journal first, so a complete copy always exists. Call ``recover`` before
        reading the rows to rewrite.
        """
        journal = self.folder / f"_journal/{uuid.uuid4().hex}"
        conform_to_schema(df, self.schema).write.parquet(f"{journal.uri}/rows")
        journal.mark("ready")
        self._settle(journal, partitions)

    def recover(self) -> None:
        """Replay an interrupted rewrite if its journal is complete; otherwise discard it."""
        for name in self.folder.find("_journal/*"):
            if not self.folder.holds(f"{name}/cleared"):
                self._settle(self.folder / name, ())

    def _settle(self, journal: Folder, partitions: Iterable[str]) -> None:
        staged_path = f"{journal.uri}/rows"
        if journal.holds("ready") and not journal.holds("applied"):
            self._replace(
                self._balanced(
                    self.folder.spark.read.schema(self.schema).parquet(staged_path)
                ),
                partitions,
            )
            journal.mark("applied")
        self._no_rows().write.parquet(staged_path, mode="overwrite")
        journal.mark("cleared")

    def _replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        # Dynamic overwrite replaces only partitions that receive rows. Any still marked stale received none.
        existing_partitions = [name for name in partitions if self.folder.holds(name)]
        for name in existing_partitions:
            self.folder.mark(f"{name}/_stale")
        self._write(df, "overwrite")
        for name in existing_partitions:
            if self.folder.holds(f"{name}/_stale"):
                empty_df = self._no_rows().drop(*self.partition_by)
                empty_df.write.parquet(f"{self.folder.uri}/{name}", mode="overwrite")

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str) -> None:
        with session_settings(df.sparkSession, _PARTITIONED_WRITE_SETTINGS):
            writer = create_isolated_writer(conform_to_schema(df, self.schema)).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.folder.uri, mode=mode, partitionBy=self.partition_by)

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.folder, self.schema)
