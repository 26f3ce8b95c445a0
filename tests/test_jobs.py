"""Test batch jobs against persistent storage, covering overwrite scope and idempotency."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from playmart.operators.events import validate_records
from playmart.operators.plays import find_listens, play_facts
from playmart.operators.responses import judge_responses
from playmart.plans import accounts, dimensions, facts, log_upkeep, publish, rekeying
from playmart.plans.daily import QUARANTINE_WINDOWS, bootstrap, generate_windows
from playmart.plans.responses import QUARANTINE_RESPONSES, quarantine_responses
from playmart.queries.events import sample_listener_histories
from playmart.queries.synthetic import daily_etl, generate_event_day
from playmart.queries.trial import create_warehouse_with_dimensions
from playmart.schemas import DIM_TRACKS, DIM_USERS, EVENT_SCHEMA, FCT_TRACKPLAYS
from playmart.session import session_settings
from playmart.sources.event_log import EventLog
from playmart.sources.inputs import (
    read_catalog,
    read_events,
    read_input,
    read_star_export,
)
from playmart.sources.warehouse import Warehouse
from tests.support import (
    at,
    to_multiset,
    make_event,
    run_reference_sql,
    make_input_df,
    sum_plan_metric,
    collect_tuples,
)

EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
TWO_DAY_EVENTS = [
    make_event("stop", "09:00"),
    make_event("play", "10:00"),
    make_event("stop", "2025-01-01T09:00"),
    make_event("play", "2025-01-01T10:00"),
]
NEW_YEARS_EVE_FACTS = Counter([(EVE, 1, 1, None, None), (EVE, 1, 1, 0, 20241231)])
NEW_YEAR_FACTS = Counter([(NEW_YEAR, 1, 1, None, None), (NEW_YEAR, 1, 1, 0, 20250101)])


@pytest.fixture
def star(spark, warehouse) -> Warehouse:
    """Return a warehouse with user "u" and track "t" loaded into its dimension tables."""
    dimensions.load_tracks(
        warehouse,
        make_input_df(spark, "track_catalog", [{"row_index": 0, "track_id": "t"}]),
    )
    dimensions.load_users(
        warehouse, make_input_df(spark, "user_profiles", [{"user_id": "u"}])
    )
    return warehouse


def list_parquet_files(directory: Path, path_substring: str = "") -> set[Path]:
    return {
        file for file in directory.rglob("*.parquet") if path_substring in str(file)
    }


def test_reloading_a_day_overwrites_only_its_facts(spark, log, star):
    log.append(make_input_df(spark, "user_events", TWO_DAY_EVENTS))
    for day in (EVE, NEW_YEAR):
        facts.load_day(log, star, day)
    assert to_multiset(facts.read_facts(star)) == NEW_YEARS_EVE_FACTS + NEW_YEAR_FACTS

    log.append(make_input_df(spark, "user_events", [make_event("play", "08:59")]))
    facts.load_day(log, star, EVE)
    corrected_facts = Counter([(EVE, 1, 1, 60_000, 20241231), (EVE, 1, 1, 0, 20241231)])
    assert to_multiset(facts.read_facts(star)) == corrected_facts + NEW_YEAR_FACTS


def test_load_writes_nothing_when_partition_or_dimensions_are_missing(
    spark, log, warehouse, tmp_path
):
    log.append(make_input_df(spark, "user_events", TWO_DAY_EVENTS))
    with pytest.raises(facts.MissingInput, match="2020-01-01"):
        facts.load_day(log, warehouse, date(2020, 1, 1))
    with pytest.raises(facts.MissingInput, match="dim_users"):
        facts.load_day(log, warehouse, EVE)
    assert not list_parquet_files(tmp_path / "warehouse")


def test_backfill_recovers_from_interruption_and_preserves_days_outside_range(
    spark, log, star, monkeypatch
):
    log.append(make_input_df(spark, "user_events", TWO_DAY_EVENTS))
    original_replace_partitions = Warehouse.replace_partitions

    def fail_on_undated_table(warehouse, table, *args):
        if table == facts.FCT_UNDATED_TRACKPLAYS:
            raise InterruptedError
        original_replace_partitions(warehouse, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", fail_on_undated_table)
        facts.backfill_log(log, star)
    facts.backfill_log(log, star)
    assert to_multiset(facts.read_facts(star)) == NEW_YEARS_EVE_FACTS + NEW_YEAR_FACTS

    log.replace_days(make_input_df(spark, "user_events", []), [EVE])
    facts.backfill_log(log, star, EVE, EVE)
    assert to_multiset(facts.read_facts(star)) == NEW_YEAR_FACTS


def test_backfill_loads_extreme_event_dates(spark, log, star):
    days = [date(1, 1, 9), date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 1)]
    log.append(
        make_input_df(
            spark, "user_events", [make_event("play", f"{day}T10:00") for day in days]
        )
    )
    facts.backfill_log(log, star)
    assert sorted(row.run_date for row in facts.read_facts(star).collect()) == days


def test_late_events_rebuild_only_affected_partitions(spark, log, star, tmp_path):
    log.append(make_input_df(spark, "user_events", TWO_DAY_EVENTS))
    assert facts.load_changed_days(log, star) == [EVE, NEW_YEAR]
    unaffected_files = list_parquet_files(tmp_path, "20250101")
    log.append(
        make_input_df(
            spark,
            "user_events",
            [make_event("stop", "10:01", landed_at=at("2025-01-05"))],
        )
    )
    assert facts.load_changed_days(log, star) == [EVE]
    assert facts.load_changed_days(log, star) == []
    assert (
        unaffected_files
        and list_parquet_files(tmp_path, "20250101") == unaffected_files
    )
    assert to_multiset(facts.read_facts(star)) == to_multiset(
        play_facts(log.read(), *facts.read_dimensions(star))
    )


def test_jobs_share_event_log_without_data_loss(spark, awkward_dir, log):
    def assert_incremental_load_matches_full_load() -> None:
        assert facts.load_changed_days(log, warehouse)
        assert to_multiset(facts.read_facts(warehouse)) == to_multiset(
            play_facts(log.read(), *facts.read_dimensions(warehouse))
        )

    warehouse = create_warehouse_with_dimensions(spark, awkward_dir)
    log.append(read_events(spark, awkward_dir))
    log_upkeep.ingest_records(
        read_input(spark, awkward_dir, "event_records"), log, warehouse
    )
    facts.backfill_log(log, warehouse)
    log.append(
        make_input_df(
            spark, "user_events", [make_event("play", "10:00", track="a")] * 2
        )
    )
    assert_incremental_load_matches_full_load()

    delivery_counts = to_multiset(log.read().select(EVENT_SCHEMA.names))
    log_upkeep.compact_log(log, EVE, EVE)
    log_upkeep.compact_log(log)
    compacted_df = (
        EventLog(spark, log.path, log_upkeep.COMPACTED_EVENT_SCHEMA)
        .read()
        .select(*EVENT_SCHEMA.names, "deliveries")
    )
    assert to_multiset(compacted_df) == Counter(
        (*fields, count) for fields, count in delivery_counts.items()
    )
    assert_incremental_load_matches_full_load()
    with pytest.raises(ValueError, match="deliveries lack"):
        log_upkeep.compact_deliveries(read_events(spark, awkward_dir), log.path)


def test_migration_stores_or_quarantines_facts_once_and_preserves_other_loads(
    spark, awkward_dir
):
    warehouse = create_warehouse_with_dimensions(spark, awkward_dir)
    old_facts_df, *old_dimensions = read_star_export(spark, awkward_dir)
    for _ in range(2):
        rekeyed_df = rekeying.migrate_exported_facts(
            warehouse, old_facts_df, *old_dimensions
        )
    undated_df = warehouse.read(rekeying.MIGRATED_UNDATED_FACTS)
    stored_df = warehouse.read(FCT_TRACKPLAYS).unionByName(
        undated_df, allowMissingColumns=True
    )
    assert to_multiset(stored_df) == to_multiset(
        rekeyed_df.filter("track_status = 'ok'").select(stored_df.columns)
    )
    quarantined_df = warehouse.read(rekeying.QUARANTINE_STORED_FACTS)
    assert {row.track_status for row in quarantined_df.collect()} == {
        "no_key",
        "orphan",
        "ambiguous",
        "gone",
    }
    unresolved_df = old_facts_df.join(
        rekeyed_df.filter("track_status != 'ok'"), "row_no", "left_semi"
    )
    assert to_multiset(
        quarantined_df.drop("user_status", "track_status")
    ) == to_multiset(unresolved_df)

    migrated_facts = to_multiset(facts.read_facts(warehouse))
    facts.backfill(
        make_input_df(spark, "user_events", [make_event("play", "10:00", track="a")]),
        warehouse,
    )
    with pytest.raises(ValueError, match="20241231 holds facts of another load"):
        rekeying.migrate_exported_facts(
            warehouse, old_facts_df.replace(20240701, 20241231), *old_dimensions
        )
    assert migrated_facts < to_multiset(facts.read_facts(warehouse))


def test_bootstrap_is_idempotent_and_writes_nothing_for_invalid_date(
    spark, log, warehouse, tmp_path
):
    catalog_df = spark.range(20_000).selectExpr(
        "id AS row_index", "string(id) AS track_id"
    )
    catalog_df = catalog_df.unionByName(
        make_input_df(spark, "track_catalog", []), allowMissingColumns=True
    )
    with pytest.raises(ValueError):
        bootstrap(catalog_df, log, warehouse, "2024-12-32T00:00:00")
    assert not list(tmp_path.iterdir())
    results = []
    for run_date, input_df in (
        ("2024-12-31T00:00:00", catalog_df),
        (EVE, catalog_df.repartition(3)),
    ):
        bootstrap(input_df, log, warehouse, run_date, users=50)
        results.append(
            [
                to_multiset(df)
                for df in (
                    warehouse.read(DIM_USERS),
                    log.read(),
                    facts.read_facts(warehouse),
                )
            ]
        )
    assert all(results[0]) and results[0] == results[1]


def test_rewritten_day_has_one_file_regardless_of_input_partitioning(
    spark, log, tmp_path
):
    log.append(
        make_input_df(
            spark,
            "user_events",
            [make_event("play", "10:00", f"u{index}") for index in range(40)],
        )
    )
    log.rewrite_days(log.read().repartition(4, "user_id"))
    assert len(list_parquet_files(tmp_path, "event_day=31")) == 1


def test_event_facts_and_quarantine_reconcile_with_input_after_rerun(spark, star):
    events_df = make_input_df(
        spark,
        "user_events",
        [
            make_event("play", "10:00"),
            make_event("pause", "10:01"),
            make_event("play", None),
        ],
    )
    facts.load_event_fact_table(
        make_input_df(spark, "user_events", TWO_DAY_EVENTS), star
    )
    facts.load_event_fact_table(events_df, star)
    assert star.read(facts.FCT_USER_EVENTS).count() == 1
    assert to_multiset(star.read(facts.QUARANTINE_EVENT_FACTS).select("reasons")) == {
        ("long_event_name",): 1,
        ("missing_event_ts",): 1,
    }


def test_daily_etl_loads_generated_events(spark, awkward_dir):
    actual = to_multiset(daily_etl(spark, awkward_dir))
    dimension_dfs = facts.read_dimensions(
        create_warehouse_with_dimensions(spark, awkward_dir)
    )
    assert actual and actual == to_multiset(
        play_facts(generate_event_day(spark, awkward_dir), *dimension_dfs).drop(
            "run_date"
        )
    )
    assert all(
        10_000 <= duration_ms <= 750_000 and date_key == 20241231
        for *_, duration_ms, date_key in actual
    )


def test_invalid_records_include_rejection_reasons(spark):
    # Synthetic messages; all but the first are deliberately invalid.
    valid_message = dict.fromkeys(EVENT_SCHEMA.names, "x") | {
        "event_ts": "2024-12-31",
        "event_name": "play",
        "user_id": "a" * 22,
    }
    messages_by_reasons = {
        "": valid_message,
        "bad_event_ts": valid_message | {"event_ts": "2024-12-32"},
        "missing_field,bad_event_name,bad_user_id": valid_message
        | {"event_ts": 5, "event_name": "PLAY", "user_id": "_"},
        "not_a_json_object": [valid_message],
    }
    rows = [
        {"record_id": record_id, "payload": json.dumps(message)}
        for record_id, message in enumerate(messages_by_reasons.values())
    ]
    actual_df = validate_records(make_input_df(spark, "event_records", rows)).select(
        "record_id", "reasons"
    )
    assert dict(collect_tuples(actual_df)) == dict(enumerate(messages_by_reasons))


def test_ingestion_is_idempotent_for_events_and_rejected_records(
    spark, awkward_dir, log, warehouse
):
    records_df = read_input(spark, awkward_dir, "event_records")
    log.append(read_events(spark, awkward_dir))
    existing_ids = to_multiset(log.read().select("event_id"))
    outcomes = log_upkeep.ingest_records(records_df, log, warehouse).collect()
    assert {row.outcome for row in outcomes} == {
        "rejected",
        "known",
        "repeat",
        "inserted",
    }
    rerun_outcomes = log_upkeep.ingest_records(records_df, log, warehouse).collect()
    assert {row.outcome for row in rerun_outcomes} == {"rejected", "known"}
    inserted_ids = Counter(
        (row.event_id,) for row in outcomes if row.outcome == "inserted"
    )
    assert to_multiset(log.read().select("event_id")) == existing_ids + inserted_ids
    payloads = dict(collect_tuples(records_df.select("record_id", "payload")))
    quarantined_df = (
        warehouse.read(log_upkeep.QUARANTINE_RECORDS)
        .filter("reasons != ''")
        .select("record_id", "payload")
    )
    assert to_multiset(quarantined_df) == Counter(
        (row.record_id, payloads[row.record_id]) for row in outcomes if not row.event_id
    )


def test_compaction_never_overwrites_its_own_source(spark, tmp_path):
    make_input_df(spark, "user_events", TWO_DAY_EVENTS).write.parquet(
        str(tmp_path / "deliveries")
    )
    with pytest.raises(ValueError, match="another location"):
        log_upkeep.compact_deliveries(
            spark.read.parquet(str(tmp_path / "deliveries")),
            str(tmp_path / "deliveries"),
        )


def test_listener_sampling_preserves_full_history(spark, large_sample_dir):
    sql = "SELECT user_id, count(*), min(event_ts), max(event_ts) FROM user_events WHERE user_id NOT NULL GROUP BY 1"
    population = set(run_reference_sql(large_sample_dir, sql))
    sample = set(collect_tuples(sample_listener_histories(spark, large_sample_dir)))
    assert sample <= population
    assert (
        abs(len(sample) - len(population) / 10) <= 5 * (0.09 * len(population)) ** 0.5
    )


def test_invalid_responses_and_windows_are_quarantined(spark, awkward_dir, warehouse):
    validated_df = judge_responses(read_input(spark, awkward_dir, "api_responses"))
    quarantine_responses(validated_df, warehouse)
    columns = ["response_id", "url", "verdict"]
    assert to_multiset(
        warehouse.read(QUARANTINE_RESPONSES).select(columns)
    ) == to_multiset(validated_df.filter("verdict != 'ok'").select(columns))
    generate_windows(read_input(spark, awkward_dir, "synth_windows"), warehouse)
    assert {row.status for row in warehouse.read(QUARANTINE_WINDOWS).collect()} == {
        "bad_start",
        "bad_end",
        "reversed",
    }


def test_refresh_tracks_is_idempotent(spark, awkward_dir, warehouse):
    responses_df = read_input(spark, awkward_dir, "api_responses")
    dimensions.load_tracks(warehouse, read_catalog(spark, awkward_dir))
    first_refresh_df = dimensions.refresh_tracks(warehouse, responses_df)
    assert {row.action for row in first_refresh_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {
        row.action
        for row in dimensions.refresh_tracks(warehouse, responses_df).collect()
    } == {"unchanged"}
    assert to_multiset(warehouse.read(DIM_TRACKS)) == to_multiset(
        first_refresh_df.drop("action")
    )


def test_upsert_users_is_idempotent_and_handles_out_of_order_updates(
    spark, awkward_dir, warehouse
):
    updates_df = read_input(spark, awkward_dir, "profile_updates")
    dimensions.load_users(warehouse, read_input(spark, awkward_dir, "user_profiles"))
    initial_keys = to_multiset(
        warehouse.read(DIM_USERS).select("user_id", "user_dim_id")
    )
    for batch_df in (
        updates_df.filter("day(changed_at) > 12"),
        updates_df.filter("day(changed_at) <= 12"),
    ):
        accounts.upsert_users(warehouse, batch_df)
    users_after_batches = to_multiset(warehouse.read(accounts.TRACKED_DIM_USERS))
    accounts.upsert_users(warehouse, updates_df)
    assert (
        to_multiset(warehouse.read(accounts.TRACKED_DIM_USERS)) == users_after_batches
    )
    assert initial_keys < to_multiset(
        warehouse.read(DIM_USERS).select("user_id", "user_dim_id")
    )


def test_erasure_purges_closed_accounts_from_all_files_and_preserves_other_rows(
    spark, log, warehouse, tmp_path
):
    retained_events = [
        make_event("play", "10:00", "reopened"),
        make_event("play", "10:00", None),
        make_event("play", "2025-01-02", "reopened"),
    ]
    erased_events = [
        make_event("play", "10:00", "gone"),
        make_event("play", "2025-01-01", "gone"),
        make_event("play", None, "gone"),
    ]
    log.append(make_input_df(spark, "user_events", retained_events + erased_events))
    warehouse.replace(
        accounts.USER_POOLS,
        make_input_df(
            spark, "user_pools", [{"user_id": "gone"}, {"user_id": "reopened"}]
        ),
    )
    changes = enumerate([("gone", "close"), ("reopened", "close"), ("reopened", "set")])
    rows = [
        {
            "update_id": update_id,
            "user_id": user,
            "changed_at": at("10:00"),
            "change_type": change_type,
        }
        for update_id, (user, change_type) in changes
    ]
    unaffected_files = list_parquet_files(tmp_path, "event_day=2/")

    for rows_erased in (4, 0):
        audit_df = accounts.erase_accounts(
            log,
            warehouse,
            [accounts.USER_POOLS],
            make_input_df(spark, "profile_updates", rows),
        )
        assert sum(row.rows_erased for row in audit_df.collect()) == rows_erased
        assert to_multiset(log.read().select(EVENT_SCHEMA.names)) == to_multiset(
            make_input_df(spark, "user_events", retained_events).select(
                EVENT_SCHEMA.names
            )
        )
        assert not any(
            "gone" in pq.ParquetFile(file).read()["user_id"].to_pylist()
            for file in list_parquet_files(tmp_path)
        )
    assert (
        unaffected_files
        and list_parquet_files(tmp_path, "event_day=2/") == unaffected_files
    )


def create_account_closures(spark, *user_ids: str | None) -> DataFrame:
    rows = [
        {
            "update_id": 1,
            "user_id": user_id,
            "changed_at": at("10:00"),
            "change_type": "close",
        }
        for user_id in user_ids
    ]
    return make_input_df(spark, "profile_updates", rows)


def test_erasure_audit_requires_no_extra_scans(spark, log, warehouse, monkeypatch):
    log.append(
        make_input_df(
            spark,
            "user_events",
            [make_event("play", "10:00", "stays")] * 100
            + [make_event("play", "10:00", "gone")],
        )
    )
    warehouse.replace(
        accounts.USER_POOLS, make_input_df(spark, "user_pools", [{"user_id": "gone"}])
    )
    original_read, tables_read = warehouse.read, []
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: tables_read.append(table) or original_read(table),
    )
    audit_df = accounts.erase_accounts(
        log, warehouse, [accounts.USER_POOLS], create_account_closures(spark, "gone")
    )
    assert sum_plan_metric(audit_df, "numOutputRows", "Scan") < 100
    # The table is read twice: once for the rewrite and once to read back the result.
    assert tables_read == [accounts.USER_POOLS] * 2


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_erasure_audit_counts_nulls_and_duplicates_and_omits_empty_tables(
    spark, log, warehouse, broadcast_bytes
):
    users = ["gone", "gone", "stays", "stays", None]
    tables = [accounts.USER_POOLS, accounts.USER_PROFILES]
    events = [
        make_event("play", time, user) for time in ("10:00", None) for user in users
    ]
    log.append(
        make_input_df(
            spark, "user_events", [*events, make_event("play", "2025-01-01", "gone")]
        )
    )
    warehouse.replace(
        accounts.USER_POOLS,
        make_input_df(spark, "user_pools", [{"user_id": user} for user in users]),
    )
    warehouse.replace(accounts.USER_PROFILES, make_input_df(spark, "user_profiles", []))
    partial_erasure_keys = [
        ("user_events", EVE),
        ("user_events", None),
        ("user_pools", None),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        audit_df = accounts.erase_accounts(
            log, warehouse, tables, create_account_closures(spark, "gone", "gone", None)
        )
        assert to_multiset(audit_df) == Counter(
            [
                ("user_events", NEW_YEAR, 1, 1, 0),
                *((*key, 5, 2, 3) for key in partial_erasure_keys),
            ]
        )
        audit_df = accounts.erase_accounts(
            log, warehouse, tables, create_account_closures(spark)
        )
        assert to_multiset(audit_df) == Counter(
            (*key, 3, 0, 3) for key in partial_erasure_keys
        )


def test_erased_user_keeps_surrogate_key_and_null_profile_after_replay(
    spark, log, star
):
    def make_update(update_id: int, user_id: str, change_type: str, **profile) -> dict:
        return {
            "update_id": update_id,
            "user_id": user_id,
            "changed_at": at("10:00"),
            "change_type": change_type,
            **profile,
        }

    history = [make_update(1, "u", "set", name="Kit"), make_update(2, "u", "close")]
    accounts.upsert_users(star, make_input_df(spark, "profile_updates", history))
    accounts.erase_accounts(
        log, star, [], make_input_df(spark, "profile_updates", history)
    )
    accounts.upsert_users(
        star,
        make_input_df(
            spark, "profile_updates", [*history, make_update(3, "v", "set", name="Bo")]
        ),
    )
    assert to_multiset(star.read(DIM_USERS).select("user_dim_id", "name")) == {
        (1, None): 1,
        (2, "Bo"): 1,
    }


def test_year_in_review_overwrites_only_recomputed_years(spark, warehouse):
    def make_listen_events(day: str, minutes: int) -> list[dict]:
        return [
            make_event("play", f"{day}T10:00"),
            make_event("stop", f"{day}T10:0{minutes}"),
        ]

    catalog_df = make_input_df(spark, "track_catalog", [])
    for rows in (
        make_listen_events("2024-12-31", 1) + make_listen_events("2025-01-01", 2),
        make_listen_events("2025-01-01", 3),
    ):
        summaries_df = publish.publish_year_in_review(
            warehouse,
            find_listens(make_input_df(spark, "user_events", rows)),
            catalog_df,
        )
    assert to_multiset(summaries_df.select("year", "minutes")) == {
        (2024, 1): 1,
        (2025, 3): 1,
    }
