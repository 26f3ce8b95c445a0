"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.functions.times import on_days
from playmart.operators.ranking import top_k
from playmart.operators.skew import skew_join
from playmart.queries.index import all_queries
from playmart.session import session_settings
from playmart.sources.inputs import read_events
from tests.support import get_executed_plan

QUERIES = all_queries()
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_pairing_shuffles_once_and_reads_four_columns(spark, sample_dir):
    plan = get_executed_plan(QUERIES["track_plays"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert (
        "ReadSchema: struct<event_ts:timestamp,event_name:string,user_id:string,track_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["trackplay_facts", "synth_clickstream", "listener_percentiles", "conform_events"],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(spark, sample_dir, name):
    assert not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


def test_json_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["catalog_tracks_by_id"](spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_date_range_prunes_partitions(spark, awkward_dir, log):
    log.append(read_events(spark, awkward_dir))
    plan = get_executed_plan(log.read_range(date(2024, 12, 30), date(2025, 1, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*event_year", plan)


def test_date_filter_is_pushed_down_to_raw_event_scan(spark, sample_dir):
    day_events = read_events(spark, sample_dir).filter(
        on_days("event_ts", [date(2024, 12, 31)])
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(event_ts",
        get_executed_plan(day_events),
    )


def test_skew_join_splits_hot_key_between_aggregations(spark):
    facts = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    dimension = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined = (
            skew_join(facts, dimension, "key", "left")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(joined)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k(spark.range(1000).withColumn("key", col("id") % 2), ["key"], ["id"], 5)
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
