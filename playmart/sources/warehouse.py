"""Warehouse tables, stored as Parquet under one location and registered in one catalog database."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAR_SCHEMA, Table, conform_to_schema
from playmart.sources.files import Folder
from playmart.sources.parquet import (
    NULL_PARTITION,
    PartitionedDataset,
    SnapshotDataset,
    create_isolated_writer,
)

DEFAULT_DATABASE = "dwh"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables queryable in SQL as ``<database>.<table>``. Concurrent writes to a table are not supported.

    The files are the source of truth. Tables are registered on first use, so jobs in separate applications
    see each other's writes with or without a shared metastore.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.database = database
        self._root = Folder(spark, location)
        generations = self._root.find("generation-*")
        self._generation = max(
            (int(name.rpartition("-")[2]) for name in generations), default=1
        )
        self._registered: dict[str, tuple[Table, int]] = {}
        if spark.catalog.databaseExists(database):
            database_folder = Folder(
                spark, spark.catalog.getDatabase(database).locationUri
            )
            if database_folder.uri != self._catalog_folder().uri:
                raise ValueError(
                    f"database {database} is kept at {database_folder.uri}, outside this warehouse"
                )

    def reset(self) -> None:
        """Drop the database and recreate it with empty star schema tables.

        The tables are created in a new ``generation-<n>`` folder, so they all switch atomically. Tables that
        the warehouse registered in earlier generations are then truncated. No other data is modified.
        """
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        self._registered.clear()
        if self._root.holds(f"generation-{self._generation}"):
            self._generation += 1
        for table in STAR_SCHEMA:
            self._register(table)
        for table_marker in self._root.find("generation-*/_tables/*"):
            generation, _, name = table_marker.split("/")
            truncated_marker = f"{generation}/_truncated/{name}"
            if generation != f"generation-{self._generation}" and not self._root.holds(
                truncated_marker
            ):
                self.spark.range(0).write.parquet(
                    f"{self._root.uri}/{generation}/{name}", mode="overwrite"
                )
                self._root.mark(truncated_marker)

    def is_loaded(self, table: Table) -> bool:
        """Return whether an unpartitioned table has been loaded by ``replace`` since the last reset."""
        return self._snapshot(table).version() > 0

    def partition_values(self, table: Table) -> list[str]:
        """Return the value of each existing partition folder as a string."""
        return [
            name.partition("=")[2] for name in self._partitioned(table).partitions()
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns. The result is empty if the table was never written."""
        if self._registered.get(table.name) != (table, self._snapshot(table).version()):
            self._register(table)
        return self.spark.table(self._name(table)).select(*table.schema.names)

    def replace(self, table: Table, df: DataFrame, keep_previous: bool = True) -> None:
        """Overwrite the table. If it is unpartitioned, the swap is atomic and ``df`` may be derived from it."""
        if table.partition:
            dataset = self._partitioned(table)
            dataset.replace(df, dataset.partitions())
            self._register(table)
        else:
            snapshot = self._snapshot(table)
            if snapshot.version():
                # After a crash, the catalog may still point at the slot that is about to be overwritten.
                self._register(table)
            snapshot.publish(df)
            self._register(table)
            if not keep_previous:
                snapshot.forget_previous()

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partition_values``."""
        dataset = self._partitioned(table)
        dataset.replace(df, map(dataset.partition, partition_values))
        self._register(table)

    def put_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition without listing earlier ones. A replay overwrites it."""
        if table.name not in self._registered:
            self._register(table)
        partition = f"{table.partition}={batch_id}"
        output_df = conform_to_schema(df, table.schema[:-1]).hint("rebalance")
        output_df.write.parquet(
            f"{self._folder(table).uri}/{partition}", mode="overwrite"
        )
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS PARTITION ({partition})"
        )

    def append_new(self, table: Table, df: DataFrame, key: str) -> None:
        """Append rows whose unique key is not yet in the unpartitioned table, making reruns idempotent."""
        new_rows = conform_to_schema(
            df.join(self.read(table), key, "left_anti"), table.schema
        )
        create_isolated_writer(new_rows.hint("rebalance")).parquet(
            self._snapshot(table).live_folder().uri, mode="append"
        )
        self.spark.catalog.refreshTable(self._name(table))

    def _register(self, table: Table) -> None:
        """Create or update the table's catalog entry to point at its current files."""
        sql = self.spark.sql
        name = self._name(table)
        snapshot = self._snapshot(table)
        if not self._registered:
            sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self._catalog_folder().uri)}"
            )
        location = _quote_sql_string(
            (
                self._folder(table).create()
                if table.partition
                else snapshot.live_folder()
            ).uri
        )
        if not self.spark.catalog.tableExists(name):
            self._root.mark(f"generation-{self._generation}/_tables/{table.name}")
            partition_clause = (
                f"PARTITIONED BY ({table.partition})" if table.partition else ""
            )
            sql(
                f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION {location}"
            )
        elif not table.partition:
            sql(f"ALTER TABLE {name} SET LOCATION {location}")
            existing_columns = self.spark.table(name).columns
            for field in table.schema:
                if field.name not in existing_columns:
                    sql(
                        f"ALTER TABLE {name} ADD COLUMN {field.name} {field.dataType.simpleString()}"
                    )
        if table.partition:
            self._add_new_partitions(table)
        self._registered[table.name] = (table, snapshot.version())

    def _add_new_partitions(self, table: Table) -> None:
        """Add missing partitions to the catalog without scanning them, and invalidate cached file listings."""
        if not (stored_partitions := self._partitioned(table).partitions()):
            return
        registered_partitions = {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        }
        new_values = [
            unquote(name.partition("=")[2])
            for name in stored_partitions
            if name not in registered_partitions
        ]
        literals = [
            "null" if value == NULL_PARTITION else _quote_sql_string(value)
            for value in new_values
        ]
        if partition_specs := " ".join(
            f"PARTITION ({table.partition} = {literal})" for literal in literals
        ):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self._name(table))

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _catalog_folder(self) -> Folder:
        return self._root / "catalog"

    def _folder(self, table: Table) -> Folder:
        return self._root / f"generation-{self._generation}/{table.name}"

    def _snapshot(self, table: Table) -> SnapshotDataset:
        return SnapshotDataset(self._folder(table), table.schema)

    def _partitioned(self, table: Table) -> PartitionedDataset:
        return PartitionedDataset(self._folder(table), table.schema, [table.partition])
