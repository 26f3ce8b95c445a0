"""Shared dates, input readers and scratch storage for running queries."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.operators.plays import find_listens
from playmart.plans.dimensions import load_tracks, load_users
from playmart.schemas import EVENT_SCHEMA
from playmart.session import ALLOW_DUPLICATE_JSON_KEYS_SETTING, run_concurrently
from playmart.sources.event_log import EventLog
from playmart.sources.inputs import read_catalog, read_events, read_input
from playmart.sources.scratch import make_scratch_path
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import StreamRun

# Logical date for daily jobs.
RUN_DATE = date(2024, 12, 31)
# Separates the initial load from late-arriving data, and training data from test data.
CUTOFF = date(2025, 1, 1)


def configure_json_parsing(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in the session. The setting is left enabled because evaluation is lazy."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_SETTING, "true")
    return spark


def read_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_listens(read_events(spark, data_dir))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, make_scratch_path(spark, "warehouse"), f"trial_{uuid.uuid4().hex}"
    )


def create_scratch_log(
    spark: SparkSession, schema: StructType = EVENT_SCHEMA
) -> EventLog:
    return EventLog(spark, make_scratch_path(spark, "log"), schema)


def create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(spark, make_scratch_path(spark, "stream"))


def create_warehouse_with_dimensions(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the track and user dimensions needed for surrogate key lookups."""
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: load_tracks(warehouse, read_catalog(spark, data_dir)),
        lambda: load_users(warehouse, read_input(spark, data_dir, "user_profiles")),
    )
    return warehouse
