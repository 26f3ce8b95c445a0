"""Readers for the landed inputs, stored as one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import INPUT_SCHEMAS
from playmart.sources.files import escape_glob

MAX_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed player events."""
    return read_input(spark, data_dir, "user_events")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog export and rename its first column to ``row_index``, regardless of its exported name."""
    catalog = spark.read.parquet(f"{data_dir}/track_catalog.parquet")
    return catalog.toDF("row_index", *catalog.columns[1:])


def read_star_export(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fact table, user dimension and track dimension from a previous star schema export."""
    return [
        read_input(spark, data_dir, table)
        for table in ("stored_trackplays", "stored_users", "stored_tracks")
    ]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a landed table, oldest file first. With ``batch_bytes=None``, a micro-batch reads all pending files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table}.parquet}}")


def waiting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events with all pending files in one micro-batch, for jobs that do their own batching."""
    return stream_input(spark, data_dir, "user_events", batch_bytes=None)
