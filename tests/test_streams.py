"""Streaming tests: feed each stream several batches, fail after a batch is written but before it commits, then restart."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.streaming import DataStreamWriter

from playmart.operators.plays import play_facts
from playmart.plans.facts import read_dimensions, read_facts
from playmart.queries import streams
from playmart.queries.sql_terms import VALID_MESSAGES_CTE
from playmart.queries.trial import create_warehouse_with_dimensions
from playmart.schemas import BIGINT, columns
from playmart.sources.files import Folder
from playmart.sources.inputs import read_input, stream_input, waiting_events
from playmart.streaming import activity, loads, upserts
from playmart.streaming.runner import MAX_BATCH_ROWS, StreamRun, first_deliveries
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    to_multiset,
    make_event,
    get_executed_plan,
    make_df_from_columns,
    collect_tuples,
)

NUM_PARTS = 3


def write_landing_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to a landing table, with a later modification time than the existing files."""
    (folder := folder / f"{table}.parquet").mkdir(exist_ok=True)
    part = len(list(folder.iterdir()))
    pq.write_table(make_arrow_table(table, rows), folder / f"{part}.parquet")
    os.utime(folder / f"{part}.parquet", (time.time() + part,) * 2)


@pytest.fixture
def interrupt(monkeypatch):
    """Return a function that runs a stream and fails it after it writes a batch with ID >= ``min_batch_id``."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def run(run_stream: Callable[[], None], min_batch_id: int = 0) -> None:
        def failing_foreach_batch(
            writer: DataStreamWriter, process_batch: Callable
        ) -> DataStreamWriter:
            def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
                process_batch(batch_df, batch_id)
                if batch_id >= min_batch_id:
                    raise InterruptedError

            return original_foreach_batch(writer, process_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            run_stream()

    return run


@pytest.fixture
def feed(spark, tmp_path, interrupt):
    def run(
        table: str,
        job: Callable[[DataFrame, StreamRun], None],
        order_by: str | None = None,
    ) -> None:
        rows = make_edge_case_tables()[table]
        random.Random(2).shuffle(rows)
        if order_by:
            rows.sort(key=lambda row: row[order_by])
        parts = [
            rows[len(rows) * part // NUM_PARTS : len(rows) * (part + 1) // NUM_PARTS]
            for part in range(NUM_PARTS)
        ]

        def run_stream() -> None:
            job(
                stream_input(spark, str(tmp_path), table, batch_bytes=1),
                StreamRun(spark, str(tmp_path / "state")),
            )

        write_landing_file(tmp_path, table, parts[0])
        run_stream()
        for part in parts[1:]:
            write_landing_file(tmp_path, table, part)
        interrupt(run_stream)
        run_stream()

    return run


def test_ingest(feed, awkward_dir, log, warehouse):
    feed(
        "event_records",
        lambda records, run: loads.ingest_stream(records, log, warehouse, run),
    )
    assert_matches_sql(log.read(), streams.STREAM_EVENT_INGEST_SQL, awkward_dir)
    invalid_records_sql = f"""
        WITH {VALID_MESSAGES_CTE} SELECT record_id, payload FROM event_records ANTI JOIN valid_messages USING (record_id)"""
    quarantined = warehouse.read(loads.REJECTED_STREAM_RECORDS)
    assert_matches_sql(
        quarantined.select("record_id", "payload"), invalid_records_sql, awkward_dir
    )


def test_fact_stream_handles_out_of_order_events(spark, feed, awkward_dir):
    warehouse = create_warehouse_with_dimensions(spark, awkward_dir)
    feed(
        "user_events", lambda events, run: loads.run_fact_stream(events, warehouse, run)
    )
    assert_matches_sql(
        read_facts(warehouse).drop("run_date"),
        streams.STREAM_TRACKPLAY_FACTS_SQL,
        awkward_dir,
    )


def test_trends(feed, awkward_dir, warehouse):
    feed(
        "user_events",
        lambda events, run: activity.follow_trends(events, warehouse, run),
        "landed_at",
    )
    assert_matches_sql(
        warehouse.read(activity.TRENDING_TRACKS),
        streams.STREAM_TRENDING_TRACKS_SQL,
        awkward_dir,
    )


def test_sessions(feed, awkward_dir, warehouse):
    feed(
        "user_events",
        lambda events, run: activity.follow_sessions(events, warehouse, run),
        "landed_at",
    )
    assert_matches_sql(
        activity.all_sessions(warehouse),
        streams.STREAM_ACTIVITY_SESSIONS_SQL,
        awkward_dir,
    )
    assert (
        0
        < warehouse.read(activity.OPEN_SESSIONS).count()
        < warehouse.read(activity.CLOSED_SESSIONS).count()
    )


@pytest.mark.parametrize(
    "batch_rows", [MAX_BATCH_ROWS, 2], ids=["one range", "two ranges"]
)
def test_pending_events_are_read_once(spark, warehouse, tmp_path, batch_rows):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda _: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    write_landing_file(
        tmp_path,
        "user_events",
        [make_event("play", event_time) for event_time in ("10:00", "10:10", "12:00")],
    )
    events = waiting_events(spark, str(tmp_path)).filter(count_reads_udf("event_id"))
    activity.follow_sessions(
        events,
        warehouse,
        StreamRun(spark, str(tmp_path / "state"), batch_rows=batch_rows),
    )
    assert to_multiset(activity.all_sessions(warehouse).select("events")) == {
        (2,): 1,
        (1,): 1,
    }
    assert read_count.value == 3


def test_high_volume_user_is_preaggregated_before_session_merge(
    spark, tmp_path, monkeypatch
):
    merge_sessions = activity.merge_sessions
    input_counts = []
    monkeypatch.setattr(
        activity,
        "merge_sessions",
        lambda df: input_counts.append(df.count()) or merge_sessions(df),
    )
    write_landing_file(
        tmp_path,
        "user_events",
        [make_event("play", f"10:{minute:02}") for minute in range(60)],
    )
    assert collect_tuples(streams.stream_activity_sessions(spark, str(tmp_path))) == [
        ("u", at("10:00"), at("10:59"), 60, 60)
    ]
    assert input_counts == [2]


def test_sessions_handle_edge_case_events_and_noop_batches(spark, warehouse, tmp_path):
    beyond_gap = [
        make_event("play", "2024-11-30T23:40"),
        make_event("play", "2024-12-01T00:20"),
    ]
    at_gap_boundary = [
        make_event("play", "10:00"),
        make_event(None, "10:30", track=None),
        make_event("stop", "11:00:00.000001"),
    ]
    ignored = [
        make_event("play", "10:00", None),
        make_event("play", None),
        make_event("play", "2020-01-01", landed_at=at("10:00")),
    ]
    for rows in (ignored, beyond_gap + at_gap_boundary * 2, [], at_gap_boundary):
        write_landing_file(tmp_path, "user_events", rows)
        run = StreamRun(spark, str(tmp_path / "state"))
        activity.follow_sessions(waiting_events(spark, str(tmp_path)), warehouse, run)
    assert_matches_sql(
        activity.all_sessions(warehouse),
        streams.STREAM_ACTIVITY_SESSIONS_SQL,
        str(tmp_path),
    )
    assert (
        warehouse.read(activity.CLOSED_SESSIONS).count(),
        warehouse.read(activity.OPEN_SESSIONS).count(),
    ) == (2, 2)


def test_unfinished_plays(feed, awkward_dir, warehouse):
    feed(
        "user_events",
        lambda events, run: activity.watch_unfinished_plays(events, warehouse, run),
        "landed_at",
    )
    assert_matches_sql(
        activity.unfinished_plays(warehouse),
        streams.STREAM_UNFINISHED_PLAYS_SQL,
        awkward_dir,
    )
    assert (
        0
        < warehouse.read(activity.WAITING_PLAYS).count()
        < warehouse.read(activity.PLAY_ALERTS).count()
    )


@pytest.mark.parametrize(
    ("job", "result", "sql"),
    [
        (
            activity.follow_trends,
            lambda warehouse: warehouse.read(activity.TRENDING_TRACKS),
            streams.STREAM_TRENDING_TRACKS_SQL,
        ),
        (
            activity.follow_sessions,
            activity.all_sessions,
            streams.STREAM_ACTIVITY_SESSIONS_SQL,
        ),
        (
            activity.watch_unfinished_plays,
            activity.unfinished_plays,
            streams.STREAM_UNFINISHED_PLAYS_SQL,
        ),
    ],
    ids=["trends", "sessions", "alerts"],
)
def test_unordered_files_are_processed_in_bounded_batches(
    spark, awkward_dir, warehouse, tmp_path, interrupt, job, result, sql
):
    def run_stream() -> None:
        run = StreamRun(spark, str(tmp_path / "state"), batch_rows=max_batch_rows)
        job(waiting_events(spark, str(tmp_path)), warehouse, run)

    max_batch_rows = 300 if job is activity.follow_trends else 650
    rows = sorted(
        make_edge_case_tables()["user_events"], key=lambda row: row["event_id"]
    )
    for part in range(NUM_PARTS):
        write_landing_file(
            tmp_path,
            "user_events",
            rows[len(rows) * part // NUM_PARTS : len(rows) * (part + 1) // NUM_PARTS],
        )
    interrupt(run_stream, min_batch_id=1)
    run_stream()
    assert_matches_sql(result(warehouse), sql, awkward_dir)
    assert len(list(tmp_path.glob("state/job/checkpoint/commits/[0-9]*"))) >= 3


def test_events_in_finalized_time_range_fail_the_stream(spark, warehouse, tmp_path):
    def process_events(*rows: dict) -> None:
        write_landing_file(tmp_path, "user_events", list(rows))
        run = StreamRun(spark, str(tmp_path / "state"))
        activity.watch_unfinished_plays(
            waiting_events(spark, str(tmp_path)), warehouse, run
        )

    process_events(make_event("play", "2025-01-20T10:00"))
    process_events(make_event("pause", "2025-01-20T11:00"))
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        process_events(make_event("play", "2025-01-17T09:59"))


def test_open_sessions_are_readable_while_stream_is_running(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "user_events",
        [make_event("play", "10:00"), make_event("stop", "10:03")],
    )
    run = StreamRun(spark, str(tmp_path / "state"), every="1 second")
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            activity.follow_sessions,
            waiting_events(spark, str(tmp_path)),
            warehouse,
            run,
        )
        try:
            deadline = time.time() + 180
            while not (tmp_path / "state/checkpoint/commits/0").exists():
                assert not future.done() and time.time() < deadline
                time.sleep(0.2)
            assert collect_tuples(warehouse.read(activity.OPEN_SESSIONS)) == [
                ("u", at("10:00"), at("10:03"), 2, 1)
            ]
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_late_event_reprocesses_only_affected_plays(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = create_warehouse_with_dimensions(spark, awkward_dir)
    captured_inputs = []

    def spy_play_facts(
        events: DataFrame, *dimensions: DataFrame, **kwargs
    ) -> DataFrame:
        captured_inputs.append(
            to_multiset(events.select("user_id", "track_id", "event_ts"))
        )
        return play_facts(events, *dimensions, **kwargs)

    monkeypatch.setattr(loads, "play_facts", spy_play_facts)
    plays = [
        make_event("play", *event_args)
        for event_args in product(["10:00", "2025-01-01"], ["u", None], "ab")
    ]
    for rows in (plays, [make_event("stop", "10:01", None, "a")]):
        write_landing_file(tmp_path, "user_events", rows)
        run = StreamRun(spark, str(tmp_path / "state"))
        loads.run_fact_stream(
            stream_input(spark, str(tmp_path), "user_events"), warehouse, run
        )
    assert captured_inputs[1] == {
        (None, "a", at("10:00")): 1,
        (None, "a", at("10:01")): 1,
    }
    all_events = read_input(spark, str(tmp_path), "user_events")
    assert to_multiset(read_facts(warehouse)) == to_multiset(
        play_facts(all_events, *read_dimensions(warehouse))
    )


def test_listener_totals_handle_out_of_order_events(spark, feed, awkward_dir, tmp_path):
    path = str(tmp_path / "totals")
    feed(
        "user_events",
        lambda events, run: upserts.run_listener_totals_stream(events, path, run),
    )
    assert_matches_sql(
        upserts.listener_totals(spark, path),
        streams.STREAM_LISTENER_TOTALS_SQL,
        awkward_dir,
    )


def test_track_count_rows_do_not_set_last_track_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        upserts,
        "first_deliveries",
        lambda df: first_deliveries(df.filter("event_ts IS NULL")),
    )
    write_landing_file(tmp_path, "user_events", [make_event("play", "10:00")])
    totals = streams.stream_listener_totals(spark, str(tmp_path))
    assert collect_tuples(totals.select("tracks", "last_track_id")) == [(1, None)]


def test_listener_totals_match_sql_after_each_edge_case_batch(spark, tmp_path):
    ignored = [
        make_event("play", None),
        make_event("play", "11:00", None),
        make_event("play", "11:00", track=None),
    ]
    tied_plays = [
        make_event("play", "10:00", track=track) for track in ("a", "b", "b", "")
    ]
    path = str(tmp_path / "totals")
    run = StreamRun(spark, str(tmp_path / "state"))
    for rows in (
        ignored,
        tied_plays,
        [*tied_plays, make_event("play", "09:00", track="z")],
    ):
        write_landing_file(tmp_path, "user_events", rows)
        upserts.run_listener_totals_stream(
            stream_input(spark, str(tmp_path), "user_events"), path, run
        )
        assert_matches_sql(
            upserts.listener_totals(spark, path),
            streams.STREAM_LISTENER_TOTALS_SQL,
            str(tmp_path),
        )


def test_account_upserts_handle_out_of_order_updates(
    spark, feed, awkward_dir, tmp_path
):
    path = str(tmp_path / "accounts")
    profiles = read_input(spark, awkward_dir, "user_profiles")
    feed(
        "profile_updates",
        lambda updates, run: upserts.run_account_upsert_stream(
            profiles, updates, path, run
        ),
    )
    assert_matches_sql(
        upserts.read_open_accounts(spark, path),
        streams.STREAM_PROFILE_UPSERTS_SQL,
        awkward_dir,
    )


def test_upsert_table_retains_rows_after_compaction(spark, tmp_path):
    schema = columns(key=BIGINT, version=BIGINT)
    table = upserts.UpsertTable(
        Folder(spark, str(tmp_path)), schema, ["key"], ["version"], fold_every=2
    )
    for batch_id, key, version in [
        (0, 1, 5),
        (1, 2, 1),
        (2, 1, 4),
        (2, 1, 4),
        (3, 2, 2),
        (4, 3, 1),
    ]:
        table.upsert(
            make_df_from_columns(spark, key=[key], version=[version]), batch_id
        )
    assert to_multiset(table.read()) == {(1, 5): 1, (2, 2): 1, (3, 1): 1}
    assert len(list(tmp_path.glob("changes/slot=*"))) == 2


def test_single_batch_is_read_without_shuffle(spark, tmp_path):
    table = upserts.UpsertTable(
        Folder(spark, str(tmp_path)),
        columns(key=BIGINT, version=BIGINT),
        ["key"],
        ["version"],
    )
    table.upsert(
        make_df_from_columns(spark, key=[1, 1, None, None], version=[1, 2, 3, 3]), 0
    )
    assert to_multiset(table.read()) == {(1, 2): 1, (None, 3): 1}
    assert "Exchange" not in get_executed_plan(table.read())
