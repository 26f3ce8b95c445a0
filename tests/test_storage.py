"""Tests for event log, warehouse and scratch storage guarantees, especially after interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp

from playmart.schemas import BIGINT, EVENT_SCHEMA, INT, STAR_SCHEMA, Table, columns
from playmart.sources.event_log import EventLog
from playmart.sources.files import ScratchFolder
from playmart.sources.parquet import PartitionedDataset
from playmart.sources.scratch import materialize, scratch_scope, get_shared_folder
from playmart.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_event,
    make_input_df,
    sum_plan_metric,
    make_df_from_columns,
)

NUMBERS_TABLE = Table("numbers", columns(n=BIGINT))
BY_DAY_TABLE = Table("by_day", columns(n=BIGINT, day=INT), partition="day")


def test_reset_leaves_only_empty_star_schema(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_df_from_columns(spark, n=[1]))
    warehouse.reset()
    tables = {table.name for table in spark.catalog.listTables(warehouse.database)}
    assert tables == {"dim_tracks", "dim_users", "dim_dates", "fct_trackplays"}
    for table in (*STAR_SCHEMA, NUMBERS_TABLE):
        assert warehouse.read(table).isEmpty()
        catalog_columns = spark.catalog.listColumns(
            f"{warehouse.database}.{table.name}"
        )
        assert [
            (column.name, column.dataType, column.isPartition)
            for column in catalog_columns
        ] == [
            (field.name, field.dataType.simpleString(), field.name == table.partition)
            for field in table.schema
        ]


def test_reset_deletes_table_data_and_preserves_unmanaged_files(
    spark, warehouse, tmp_path
):
    for number in (1, 2):
        warehouse.replace(NUMBERS_TABLE, make_df_from_columns(spark, n=[number]))
    warehouse.replace(BY_DAY_TABLE, make_df_from_columns(spark, n=[3], day=[1]))
    make_df_from_columns(spark, n=[4]).write.parquet(
        str(tmp_path / "warehouse/generation-1/notes")
    )
    warehouse.reset()
    rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert rows == [{"n": 4}]


def test_outlive_scope_defers_cleanup_to_parent_scope(spark):
    with scratch_scope():
        with scratch_scope():
            (file,) = materialize(
                spark.range(1, numPartitions=1), outlive_scope=True
            ).inputFiles()
        assert Path(urlsplit(file).path).exists()
    assert not Path(urlsplit(file).path).exists()


def test_warehouse_rejects_external_database_and_invalid_name(spark, tmp_path):
    with pytest.raises(ValueError, match="outside this warehouse"):
        Warehouse(spark, str(tmp_path), "default")
    with pytest.raises(ValueError, match="not a database name"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_tables_are_rediscovered_without_metastore(spark, tmp_path):
    location = str(tmp_path / "a listener's warehouse")
    first = Warehouse(spark, location, "first_application")
    first.reset()
    first.replace(NUMBERS_TABLE, make_df_from_columns(spark, n=[1]))
    first.replace(BY_DAY_TABLE, make_df_from_columns(spark, n=[2], day=[3]))
    second = Warehouse(spark, location, "second_application")
    assert (
        to_multiset(second.read(NUMBERS_TABLE)),
        to_multiset(second.read(BY_DAY_TABLE)),
    ) == ({(1,): 1}, {(2, 3): 1})


def test_replace_is_atomic_and_can_read_from_target_table(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_df_from_columns(spark, n=[1, 2]))
    for _ in range(2):
        warehouse.replace(
            NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).selectExpr("n + 10 AS n")
        )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            NUMBERS_TABLE,
            warehouse.read(NUMBERS_TABLE).selectExpr(
                "if(n = 22, raise_error('stopped'), n) AS n"
            ),
        )
    assert to_multiset(spark.table(f"{warehouse.database}.numbers")) == {
        (21,): 1,
        (22,): 1,
    }


def test_replaces_only_specified_and_written_partitions(spark, warehouse):
    warehouse.replace(
        BY_DAY_TABLE, make_df_from_columns(spark, n=[1, 2, 3], day=[1, 2, 3])
    )
    warehouse.replace_partitions(
        BY_DAY_TABLE, make_df_from_columns(spark, n=[9], day=[1]), [1, 2, 4]
    )
    assert to_multiset(warehouse.read(BY_DAY_TABLE)) == {(9, 1): 1, (3, 3): 1}


def test_append_new_is_idempotent(spark, warehouse):
    for numbers in ([1, 2], [2, 3], [2, 3]):
        warehouse.append_new(NUMBERS_TABLE, make_df_from_columns(spark, n=numbers), "n")
    assert to_multiset(warehouse.read(NUMBERS_TABLE)) == {(1,): 1, (2,): 1, (3,): 1}


def test_log_writes_one_file_per_small_partition_with_unpadded_paths(
    spark, log, tmp_path
):
    times = ["2025-01-05T10:00", "2025-01-05T23:59", "2024-12-31T00:00", None]
    log.append(
        make_input_df(
            spark, "user_events", [make_event("play", time) for time in times]
        ).repartition(4)
    )
    assert (
        len(
            list(
                tmp_path.glob("log/event_year=2025/event_month=1/event_day=5/*.parquet")
            )
        )
        == 1
    )
    assert log.days() == [date(2024, 12, 31), date(2025, 1, 5)]
    day_events = log.read_day(date(2025, 1, 5))
    assert (day_events.schema, day_events.count(), len(day_events.inputFiles())) == (
        EVENT_SCHEMA,
        2,
        1,
    )
    assert (
        log.read().count(),
        log.read([None]).count(),
        log.read_day(date(2020, 1, 1)).count(),
    ) == (4, 1, 0)


def test_uncommitted_files_from_killed_append_are_not_published(
    spark, log, warehouse, tmp_path
):
    # Simulate the output of a task that finished just before its application was killed.
    stale_task_dir = "_temporary/0/task_1_0000_m_000000"
    events = make_input_df(spark, "user_events", [make_event("play", "10:00")])
    numbers = make_df_from_columns(spark, n=[1])
    events.write.parquet(
        f"{log.path}/{stale_task_dir}/event_year=2024/event_month=12/event_day=31"
    )
    numbers.write.parquet(
        f"{tmp_path}/warehouse/generation-1/numbers/slot-0/{stale_task_dir}"
    )
    log.append(events)
    warehouse.append_new(NUMBERS_TABLE, numbers, "n")
    assert (log.read().count(), warehouse.read(NUMBERS_TABLE).count()) == (1, 1)


def test_interrupted_rewrite_is_recovered_from_journal(spark, log, monkeypatch):
    day = date(2024, 12, 31)
    log.append(
        make_input_df(
            spark,
            "user_events",
            [make_event("play", "10:00", "stays"), make_event("play", "10:00", "goes")],
        )
    )
    original_replace = PartitionedDataset._replace

    def truncate_and_interrupt(dataset, df, partitions):
        original_replace(dataset, df.limit(0), partitions)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedDataset, "_replace", truncate_and_interrupt)
        log.rewrite_days(log.read([day]).filter("user_id = 'stays'"), [day])
    assert log.read().isEmpty()
    EventLog(spark, log.path).recover()
    assert to_multiset(log.read().select("user_id")) == {("stays",): 1}


def test_day_counts_read_only_parquet_footers(spark, log, monkeypatch):
    log.append(
        make_input_df(
            spark,
            "user_events",
            [make_event("play", "10:00")] * 30 + [make_event("play", None)] * 20,
        )
    )
    log.append(make_input_df(spark, "user_events", [make_event("play", "10:00")] * 10))
    scan_row_counts = []

    def materialize_spy(df):
        scan_row_counts.append(sum_plan_metric(df, "numOutputRows", "BatchScan"))
        return materialize(df)

    monkeypatch.setattr("playmart.sources.parquet.materialize", materialize_spy)
    assert to_multiset(log.day_counts()) == {(date(2024, 12, 31), 40): 1, (None, 20): 1}
    assert scan_row_counts == [3]
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_materialized_data_is_stable_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        df = materialize(spark.range(5).withColumn("now", current_timestamp()))
        assert to_multiset(df) == to_multiset(df)
        file = Path(urlsplit(df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlsplit(get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_scratch_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
