"""Queries that generate synthetic user profiles and listening events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.synthetic import (
    sample_daily_active_users,
    sample_tracklists,
    generate_profiles,
    with_time_bounds,
)
from playmart.plans.daily import (
    bootstrap,
    generate_days,
    generate_windows,
    run_daily_pipeline,
)
from playmart.plans.facts import read_dimensions, read_facts
from playmart.queries.sql_terms import iso_timestamp_sql
from playmart.queries.trial import (
    RUN_DATE,
    create_warehouse_with_dimensions,
    create_scratch_log,
    create_scratch_warehouse,
)
from playmart.reports.quality import trace_plays
from playmart.sources.inputs import read_catalog, read_input


def synth_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic profiles as there are rows in ``user_profiles``."""
    return generate_profiles(
        spark, read_input(spark, data_dir, "user_profiles").count()
    )


PARSE_TIME_BOUNDS_SQL = f"""
SELECT window_id, {iso_timestamp_sql("start_dt")} AS start_ts, {iso_timestamp_sql("end_dt")} AS end_ts,
       CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end'
            WHEN start_ts > end_ts THEN 'reversed' ELSE 'ok' END AS status
FROM synth_windows"""


def parse_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed start and end timestamps and validation status of each generation window."""
    windows = with_time_bounds(read_input(spark, data_dir, "synth_windows"))
    return windows.select("window_id", "start_ts", "end_ts", "status")


def user_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a tracklist from each generation window's track pool, or report why its bounds can't be met."""
    return sample_tracklists(read_input(spark, data_dir, "synth_windows"))


def synth_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alternating play and stop events within each window, quarantining invalid windows."""
    return generate_windows(
        read_input(spark, data_dir, "synth_windows"), create_scratch_warehouse(spark)
    )


def sample_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of users to be active on the run date."""
    return sample_daily_active_users(
        read_input(spark, data_dir, "user_pools"), RUN_DATE, RUN_DATE
    ).drop("day")


def generate_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic events for the run date to a scratch log and return its contents."""
    event_log = create_scratch_log(spark)
    generate_days(
        read_input(spark, data_dir, "user_pools"), event_log, RUN_DATE, RUN_DATE
    )
    return event_log.read()


def generate_event_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch log in one pass with seven days of synthetic events ending on the run date."""
    event_log = create_scratch_log(spark)
    generate_days(
        read_input(spark, data_dir, "user_pools"),
        event_log,
        RUN_DATE - timedelta(days=6),
        RUN_DATE,
    )
    return event_log.read()


def daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the run date's events, load them from the log, and return the stored facts."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    run_daily_pipeline(
        read_input(spark, data_dir, "user_pools"),
        create_scratch_log(spark),
        warehouse,
        RUN_DATE,
    )
    return read_facts(warehouse, RUN_DATE).drop("run_date")


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the catalog alone and reconcile synthetic users' plays with the stored facts."""
    event_log = create_scratch_log(spark)
    warehouse = create_scratch_warehouse(spark)
    bootstrap(
        read_catalog(spark, data_dir), event_log, warehouse, f"{RUN_DATE}T00:00:00"
    )
    return trace_plays(
        event_log.read(), read_facts(warehouse), *read_dimensions(warehouse)
    )
