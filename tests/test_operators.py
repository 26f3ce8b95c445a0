"""Test the skew-resistant operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from playmart.operators import masks, skew
from playmart.operators.components import with_connected_components
from playmart.operators.cooccurrence import Cooccurrence
from playmart.operators.ordered import (
    GroupSpec,
    detect_hot_groups,
    with_lookback_columns,
    max_before,
    previous,
    sum_before,
    with_previous,
)
from playmart.operators.ranking import number_rows, rank_descending, top_k
from playmart.operators.skew import explode_range, salted_join, prefilter_by_keys
from tests.support import to_multiset, make_df_from_columns, collect_tuples

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def table(spark, column_names: str, rows: list[tuple]):
    return make_df_from_columns(
        spark, **dict(zip(column_names.split(), map(list, zip(*rows))))
    )


def test_only_oversized_groups_are_hot(spark):
    df = make_df_from_columns(spark, key=["big"] * 50 + [None] * 50 + ["small"] * 5)
    assert to_multiset(df.filter(detect_hot_groups(df, "key").is_hot)) == {
        ("big",): 50,
        (None,): 50,
    }
    assert detect_hot_groups(df.filter("key = 'small'"), "key").is_hot is None


def test_evenly_distributed_large_groups_are_not_hot(spark):
    assert (
        detect_hot_groups(
            spark.range(10_000).withColumn("key", col("id") % 100), "key"
        ).is_hot
        is None
    )


def test_lookback_columns_across_slice_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(n % 30)]),
            n,
            rng.choice([None, n * 7 % 50]),
        )
        for n in range(400)
    ]
    df = table(spark, "key step value", rng.sample(rows, len(rows)))
    lookbacks = {
        "last": previous("value"),
        "total": sum_before("value"),
        "most": max_before("value"),
    }

    expected, history = [], defaultdict(list)
    for key, step, value in rows:
        non_null = [prev_value for prev_value in history[key] if prev_value is not None]
        expected.append(
            (
                key,
                step,
                value,
                history[key][-1] if history[key] else None,
                sum(non_null),
                max(non_null, default=None),
            )
        )
        history[key].append(value)
    assert to_multiset(
        with_lookback_columns(df, detect_hot_groups(df, "key"), ["step"], **lookbacks)
    ) == Counter(expected)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6)), min_size=1, max_size=60)
)
def test_collapsing_duplicates_preserves_lag_values_and_row_counts(spark, rows):
    actual = Counter()
    for row in with_previous(
        table(spark, "key step", rows), GroupSpec(("key",), col("key") > 0), ["step"]
    ).collect():
        actual[row.key, row.step, row.prev_step] += row.copies
    sorted_rows = sorted(rows)
    pairs = zip([(None, None), *sorted_rows], sorted_rows)
    assert actual == Counter(
        (key, step, prev_step if prev_key == key else None)
        for (prev_key, prev_step), (key, step) in pairs
    )


def test_hot_group_is_split_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    result = with_lookback_columns(
        df, detect_hot_groups(df, "key"), ["id"], before=previous("id")
    )
    assert (
        max(
            Counter(
                row[0]
                for row in result.select(spark_partition_id(), "before").collect()
            ).values()
        )
        < 3000
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = [
        ("same" if n % 3 == 0 else None if n % 7 == 0 else str(n), n)
        for n in range(600)
    ]
    numbered = number_rows(
        table(spark, "name id", rows), ["name", desc("id")], "number", after=10
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", -row[1]))
    assert to_multiset(numbered) == Counter(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 11)
    )


def test_tied_rows_have_equal_rank(spark):
    rows = [("big", n, n * n % 41) for n in range(300)] + [
        ("small", n, 5) for n in range(3)
    ]
    expected = Counter(
        (
            key,
            n,
            score,
            1 + sum(k == key and s > score for k, _, s in rows),
            sum(k == key for k, *_ in rows),
        )
        for key, n, score in rows
    )
    ranked = rank_descending(
        table(spark, "key n score", rows), ["key"], "score", "rank", "size"
    )
    assert to_multiset(ranked.select("key", "n", "score", "rank", "size")) == expected


@pytest.mark.parametrize(("most_keys", "kept"), [(3, 3), (2, 100)])
def test_prefilter_applies_only_within_broadcast_key_limit(
    spark, monkeypatch, most_keys, kept
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    assert prefilter_by_keys(spark.range(100), spark.range(3), "id").count() == kept


def test_salted_join_matches_plain_join_and_splits_many_to_many_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    left = spark.range(150).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right = left.withColumnRenamed("a", "b")
    joined = salted_join(left, right, "key", "a")
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert (
        len(
            {
                partition
                for key, partition in collect_tuples(
                    joined.select("key", spark_partition_id())
                )
                if key == 0
            }
        )
        > 3
    )


def test_explode_range_handles_any_length(spark):
    rows = [("long", 5, 5000), ("one", 3, 3), ("empty", 1, 0)]
    exploded = explode_range(
        table(spark, "key low high", rows), ["key"], col("low"), col("high"), "n"
    )
    assert to_multiset(exploded.select("key", "n")) == Counter(
        (key, n) for key, low, high in rows for n in range(low, high + 1)
    )


def test_connected_components_handle_long_chains_and_large_cliques(spark):
    names = [f"m{i:04}" for i in range(700)]
    random.Random(5).shuffle(names)
    chain = names[:300]
    clique = names[300:690]
    isolated = names[690:]
    edges = [
        (name, f"link{n + offset}") for n, name in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(name, "crowd") for name in clique] + [
        (isolated[0], "own"),
        (isolated[0], "own"),
    ]
    actual = with_connected_components(
        make_df_from_columns(spark, name=names),
        table(spark, "name value", edges),
        "name",
        ["value"],
    )
    groups = [chain, clique, *([name] for name in isolated)]
    assert to_multiset(actual) == Counter(
        (name, min(group), len(group)) for group in groups for name in group
    )


@pytest.fixture(scope="module")
def baskets() -> dict[str, set[str]]:
    rng = random.Random(7)
    items = [f"i{index:02}" for index in range(30)]
    sizes = [30, 28, 25, 25] + [rng.randint(1, 9) for _ in range(150)]
    return {
        f"g{n}": set(rng.sample(items if size > 9 else items[:20], size))
        for n, size in enumerate(sizes)
    }


# Thresholds that yield no large groups, one, four (enough to meet min_support alone), and more than the bitmask holds.
LARGE_GROUP_SIZES = [100, 29, 20, 3]


def build_cooccurrence(spark, baskets, min_support, large_group_size) -> Cooccurrence:
    memberships = table(
        spark,
        "group item",
        [(group, item) for group, items in baskets.items() for item in items],
    )
    # About half of the items are in 32 groups or more, and so count as popular.
    return Cooccurrence(
        memberships, min_support, large_group_size, popular_class=5, masked_groups=70
    )


@pytest.mark.parametrize("large_group", LARGE_GROUP_SIZES)
def test_frequent_itemsets_are_exact_for_any_masked_group_count(
    spark, baskets, large_group
):
    counts = Counter(
        itemset
        for items in baskets.values()
        for n in (2, 3)
        for itemset in combinations(sorted(items), n)
    )
    actual = (
        build_cooccurrence(spark, baskets, 4, large_group)
        .frequent_sets()
        .select("items", "support")
    )
    assert to_multiset(actual) == Counter(
        (itemset, count) for itemset, count in counts.items() if count >= 4
    )


@pytest.mark.parametrize("large_group", LARGE_GROUP_SIZES)
def test_nearest_neighbours_are_exact_for_any_masked_group_count(
    spark, baskets, large_group
):
    item_counts = Counter(item for items in baskets.values() for item in items)
    expected = []
    for item in item_counts:
        pair_counts = Counter(
            other
            for items in baskets.values()
            if item in items
            for other in items - {item}
        )
        ranked = sorted(
            (-Fraction(count**2, item_counts[other]), other)
            for other, count in pair_counts.items()
            if count >= 2
        )
        expected += [
            (item, position, other, pair_counts[other])
            for position, (_, other) in enumerate(ranked[:3], 1)
        ]
    actual = build_cooccurrence(spark, baskets, 2, large_group).closest_partners(3)
    assert sorted(
        collect_tuples(actual.select("item_a", "position", "item_b", "support"))
    ) == sorted(expected)


@pytest.mark.parametrize(("accounts", "min_support"), [(30, 16), (100, 39)])
def test_candidate_pruning_is_exact_with_many_large_groups(
    spark, monkeypatch, accounts, min_support
):
    incidence = np.random.default_rng(accounts).random((600, accounts)) < 0.5
    pair_counts = incidence.astype(int) @ incidence.T
    item_counts = incidence.sum(axis=1)
    memberships = make_df_from_columns(
        spark, item=np.nonzero(incidence)[0], group=np.nonzero(incidence)[1]
    )
    candidate_counts = []

    def top_k_spy(df, *args):
        candidate_counts.append(df.count())
        return top_k(df, *args)

    monkeypatch.setattr(masks, "top_k", top_k_spy)
    monkeypatch.setattr(masks, "TILE_ITEMS", 100)
    monkeypatch.setattr(masks, "FIRST_PARTNERS", 16)
    actual = (
        Cooccurrence(memberships, 2, large_group=100)
        .closest_partners(3)
        .select("item_a", "position", "item_b")
    )
    nearest = np.argsort(
        -(pair_counts**2 / item_counts - 1000 * np.eye(600)), axis=1, kind="stable"
    )[:, :3]
    assert sorted(collect_tuples(actual)) == [
        (item, rank + 1, nearest[item, rank])
        for item in range(600)
        for rank in range(3)
    ]
    assert sum(candidate_counts) < 600**2 / 10

    pairs = [
        tuple(pair) for pair in np.argwhere(np.triu(pair_counts, 1) >= min_support)
    ]
    candidate_triples = [[a, b, c] for a, b in pairs for c in range(b + 1, 600)]
    triples = [
        tuple(items)
        for items in candidate_triples
        if incidence[items].all(axis=0).sum() >= min_support
    ]
    actual = (
        Cooccurrence(memberships, min_support, large_group=100)
        .frequent_sets()
        .select("items")
    )
    assert pairs and sorted(items for (items,) in collect_tuples(actual)) == sorted(
        pairs + triples
    )


def test_single_sample_detects_skew_in_groups_and_subgroups(spark, tiny_tasks):
    df = spark.range(600).selectExpr(
        "least(id % 6, 3) AS user_id", "id AS spread_out", "0 AS looped"
    )
    for subkey, is_hot in (("spread_out", False), ("looped", True)):
        user_groups = detect_hot_groups(df, "user_id", then_by=subkey)
        assert (
            user_groups.is_hot is not None
            and (user_groups.split_by(subkey).is_hot is not None) == is_hot
        )
