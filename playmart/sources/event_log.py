"""The data lake's event log, stored as Parquet in ``event_year=/event_month=/event_day=`` partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    dayofmonth,
    make_date,
    month,
    substring_index,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from playmart.functions.times import date_literal, utc_date
from playmart.schemas import EVENT_SCHEMA, INT, columns
from playmart.sources.files import Folder
from playmart.sources.parquet import NULL_PARTITION, PartitionedDataset

DAY_PARTITION_SCHEMA = columns(event_year=INT, event_month=INT, event_day=INT)


def with_day_columns(events: DataFrame) -> DataFrame:
    """Add the year, month and day partition columns, derived from ``event_ts`` in UTC."""
    day = utc_date("event_ts")
    return events.withColumns(
        {
            "event_year": year(day),
            "event_month": month(day),
            "event_day": dayofmonth(day),
        }
    )


def collect_event_dates(events: DataFrame) -> list[date | None]:
    """Collect the distinct UTC event dates. Driver memory is bounded by the date range, not the event count."""
    return [row[0] for row in events.select(utc_date("event_ts")).distinct().collect()]


class EventLog:
    """Events partitioned by UTC event date. Events with a null timestamp belong to the day ``None``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA
    ):
        self.spark, self.schema = spark, schema
        self._files = PartitionedDataset(
            Folder(spark, path),
            columns(schema, DAY_PARTITION_SCHEMA),
            DAY_PARTITION_SCHEMA.names,
        )
        self.path = self._files.folder.uri

    def days(self) -> list[date]:
        """Return the sorted partition dates, excluding the null partition."""
        dated_partitions = (
            name for name in self._files.partitions() if NULL_PARTITION not in name
        )
        return sorted(
            date(*(int(part.partition("=")[2]) for part in name.split("/")))
            for name in dated_partitions
        )

    def has_day(self, day: date) -> bool:
        return self._files.folder.holds(self._partition(day))

    def day_versions(self) -> DataFrame:
        """Return a ``version`` hash of file names and sizes for each non-null ``day``, without opening any file."""
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        files = reader.load(
            [f"{self.path}/{self._partition(day)}" for day in self.days()]
        )
        version = bit_xor(xxhash64(substring_index("path", "/", -1), "length"))
        return files.groupBy(make_date(*DAY_PARTITION_SCHEMA.names).alias("day")).agg(
            version.alias("version")
        )

    def day_counts(self) -> DataFrame:
        """Return the current event ``count`` for each ``day``, reading only the Parquet footers."""
        return self._files.row_counts().select(
            make_date(*DAY_PARTITION_SCHEMA.names).alias("day"), "count"
        )

    def feeds(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` belongs to this log."""
        path_prefix = urlsplit(self.path).path + "/"
        return any(
            unquote(urlsplit(file).path).startswith(path_prefix)
            for file in df.inputFiles()
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the whole log or only the given days, including the partition columns."""
        return self._files.read(None if days is None else map(self._partition, days))

    def read_day(self, day: date) -> DataFrame:
        """Read one day's events without listing or scanning other partitions."""
        return self.read([day]).drop(*DAY_PARTITION_SCHEMA.names)

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read events from ``start_date`` to ``end_date`` inclusive, using partition pruning."""
        in_range = make_date(*DAY_PARTITION_SCHEMA.names).between(
            date_literal(start_date), date_literal(end_date)
        )
        return self.read().filter(in_range).drop(*DAY_PARTITION_SCHEMA.names)

    def append(self, events: DataFrame) -> None:
        """Append events to their date partitions."""
        self._files.append(with_day_columns(events))

    def replace(self, events: DataFrame) -> None:
        """Overwrite the entire log with ``events``."""
        self._files.replace(with_day_columns(events), self._files.partitions())

    def replace_days(self, events: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` without a shuffle. Empty days still get a partition folder."""
        partitions = list(map(self._partition, days))
        self._files.replace(with_day_columns(events), partitions, is_balanced=True)
        for name in partitions:
            (self._files.folder / name).create()

    def rewrite_days(
        self, events: DataFrame, days_to_clear: Iterable[date | None] = ()
    ) -> None:
        """Rewrite date partitions with events read from them, without data loss if interrupted.

        Call ``recover`` before reading the events. ``days_to_clear`` lists the days to empty if they get no events.
        """
        self._files.rewrite(
            with_day_columns(events), map(self._partition, days_to_clear)
        )

    def recover(self) -> None:
        """Restore the log to a consistent state after an interrupted rewrite."""
        self._files.recover()

    def _partition(self, day: date | None) -> str:
        return self._files.partition(
            *((day.year, day.month, day.day) if day else (None, None, None))
        )
