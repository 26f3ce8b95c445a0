"""Jobs that process account changes: user upserts, profile history and account erasure."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from playmart.functions.times import utc_date
from playmart.operators.accounts import (
    redact_closed_users,
    find_closed_accounts,
    merge_account_changes,
    build_profile_history,
)
from playmart.operators.skew import skew_join
from playmart.schemas import (
    BIGINT,
    BOOLEAN,
    DIM_USERS,
    INPUT_SCHEMAS,
    INT,
    PROFILE_SCHEMA,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from playmart.session import run_concurrently
from playmart.sources.event_log import EventLog
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse

# The user dimension with change-tracking columns, which the first merge adds.
TRACKED_DIM_USERS = Table(
    DIM_USERS.name,
    columns(
        DIM_USERS.schema,
        is_closed=BOOLEAN,
        is_new=BOOLEAN,
        changed_at=TIMESTAMP,
        update_id=BIGINT,
        set_at=TIMESTAMP,
        set_update_id=BIGINT,
    ),
)
PROFILE_HISTORY = Table(
    "user_profile_history",
    columns(
        columns(user_id=STRING, version=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
        PROFILE_SCHEMA,
    ),
)
USER_PROFILES = Table("user_profiles", INPUT_SCHEMAS["user_profiles"])
USER_POOLS = Table("user_pools", INPUT_SCHEMAS["user_pools"])
USER_TABLES = (PROFILE_HISTORY, USER_PROFILES, USER_POOLS)


def upsert_users(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge account changes into the user dimension, preserving existing surrogate keys."""
    with scratch_scope():
        warehouse.replace(
            TRACKED_DIM_USERS,
            merge_account_changes(warehouse.read(TRACKED_DIM_USERS), updates),
        )


def store_profile_history(
    warehouse: Warehouse, profiles: DataFrame, updates: DataFrame
) -> None:
    """Overwrite the profile history table (SCD Type 2)."""
    with scratch_scope():
        warehouse.replace(PROFILE_HISTORY, build_profile_history(profiles, updates))


def erase_accounts(
    log: EventLog, warehouse: Warehouse, tables: Iterable[Table], updates: DataFrame
) -> DataFrame:
    """Delete closed accounts from the event log and from unpartitioned tables that have a ``user_id``.

    Returns the original, deleted and remaining row counts per table and day. Only affected log partitions
    are rewritten. Rows in the user dimension are kept, with their profile fields redacted.
    """
    closed = materialize(find_closed_accounts(updates))
    if warehouse.is_loaded(DIM_USERS):
        redacted_users = redact_closed_users(warehouse.read(TRACKED_DIM_USERS), closed)
        warehouse.replace(TRACKED_DIM_USERS, redacted_users, keep_previous=False)
    table_delete_jobs = (
        partial(_delete_from_table, warehouse, table, closed) for table in tables
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, partial(_delete_from_log, log, closed), *table_delete_jobs
        ),
    )


def _delete_from_log(log: EventLog, closed: DataFrame) -> DataFrame:
    log.recover()
    daily_counts = _count_closed_account_rows(log.read(), closed)
    if affected_days := daily_counts.filter("rows_erased > 0").collect():
        retained_events = skew_join(
            log.read(row.event_date for row in affected_days),
            closed,
            "user_id",
            "left_anti",
        )
        log.rewrite_days(
            retained_events,
            [
                row.event_date
                for row in affected_days
                if row.rows_erased == row.rows_before
            ],
        )
    return _build_erasure_report(
        "user_events",
        daily_counts.join(log.day_counts(), expr("event_date <=> day"), "left"),
    )


def _delete_from_table(
    warehouse: Warehouse, table: Table, closed: DataFrame
) -> DataFrame:
    """Delete closed accounts from a table. It is always rewritten, so row counts are observed during the write."""
    observation = Observation()
    flagged = skew_join(
        warehouse.read(table),
        closed.selectExpr("user_id", "true AS _closed"),
        "user_id",
        "left",
    )
    observed = flagged.observe(
        observation,
        F.count("*").alias("rows_before"),
        F.count("_closed").alias("rows_erased"),
    )
    warehouse.replace(table, observed.filter("_closed IS NULL"), keep_previous=False)
    metrics = {
        name: lit(count).cast("bigint") for name, count in observation.get.items()
    }
    remaining_count = warehouse.read(table).groupBy().count()
    return _build_erasure_report(
        table.name,
        remaining_count.withColumns({"event_date": lit(None).cast("date"), **metrics}),
    )


def _count_closed_account_rows(events: DataFrame, closed: DataFrame) -> DataFrame:
    user_day_counts = events.groupBy(
        utc_date("event_ts").alias("event_date"), "user_id"
    ).agg(F.count("*").alias("held"))
    return materialize(
        skew_join(user_day_counts, closed, "user_id", "left")
        .groupBy("event_date")
        .agg(
            F.sum("held").alias("rows_before"),
            expr("sum(if(closing IS NULL, 0, held))").alias("rows_erased"),
        )
    )


def _build_erasure_report(table_name: str, daily_counts: DataFrame) -> DataFrame:
    """Build report rows for days that had data. ``count`` is the row count after deletion, with null meaning 0."""
    return daily_counts.filter("rows_before > 0").select(
        lit(table_name).alias("table_name"),
        "event_date",
        "rows_before",
        "rows_erased",
        coalesce("count", lit(0)).alias("rows_after"),
    )
