"""Test that every query with a reference SQL statement returns exactly the same result as that statement."""

from __future__ import annotations

import pytest

from playmart.operators.ordered import detect_hot_groups
from playmart.queries.index import all_queries, sql_of
from playmart.sources.inputs import read_input
from tests.support import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]

# Queries that sort within groups and therefore use a separate code path for hot groups.
ORDERED_QUERIES = (
    "event_play_span",
    "track_plays",
    "stitch_midnight_plays",
    "pairing_anomalies",
    "fact_reconciliation",
    "catalog_search_items",
    "user_profile_history",
    "listens_with_profile",
    "listening_sessions",
    "track_transitions",
    "concurrent_account_use",
    "looped_play_suspects",
    "stream_activity_sessions",
    "stream_unfinished_plays",
)
REALISTIC_DATA_QUERIES = (
    "trackplay_facts",
    "daily_trackplay_load",
    "initial_load",
    "conform_events",
    "catalog_search_items",
    "year_in_review",
    "weekly_track_chart",
    "similar_tracks",
    "approx_similar_listeners",
    "rekey_stored_facts",
)
# Queries whose control flow depends on intermediate results.
MULTI_STEP_QUERIES = (
    "backfill_trackplays",
    "late_event_reload",
    "upsert_dim_users",
    "erase_closed_accounts",
    "frequent_track_sets",
    "linked_accounts",
    "track_pagerank",
    "listener_segments",
    "predict_skips",
    "stream_activity_sessions",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), sql_of(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    ("table", "keys"),
    [
        ("user_events", ["user_id", "track_id"]),
        ("profile_updates", ["user_id"]),
        ("api_responses", ["request_id"]),
    ],
)
def test_edge_case_data_contains_hot_groups(
    spark, awkward_dir, tiny_tasks, table, keys
):
    assert (
        detect_hot_groups(read_input(spark, awkward_dir, table), *keys).is_hot
        is not None
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_with_hot_groups(spark, awkward_dir, tiny_tasks, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", REALISTIC_DATA_QUERIES)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
