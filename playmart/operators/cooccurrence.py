"""Exact co-occurrence counts for item pairs and triples across groups, with no capping or sampling.

A self-join would shuffle every pair within every group. Two optimizations avoid that:

* Pairs are keyed by the less frequent item, and each group's more frequent items are shuffled as one array.
  Only pairs of two popular items are exploded into rows, and partial aggregation reduces those before the shuffle.
* Pairs are never enumerated for the largest groups, which may contain much of the catalog. Each such group is
  assigned a bit in a per-item bitmask, and its contribution to an itemset's support is computed from the masks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.types import ArrayType

from playmart.operators.masks import GroupBitmasks
from playmart.operators.ranking import number_rows, top_k
from playmart.operators.skew import salted_join, skew_join, repartition_by_keys
from playmart.sources.scratch import materialize

LARGE_GROUP_ITEMS = 256
# An item is popular if it appears in at least 2**POPULAR_CLASS groups.
POPULAR_CLASS = 11
MASKED_GROUPS = 512
# Item number = frequency class * CLASS_WIDTH + row number ordered by item id.
CLASS_WIDTH = 2**40


class Cooccurrence:
    """Find itemsets that appear in at least ``min_support`` groups.

    ``memberships`` contains distinct (``group``, ``item``) pairs. Up to ``masked_groups`` groups with more
    than ``large_group`` items are encoded as bitmasks. Any remaining large groups are split into chunks of about
    that size, and the chunk pairs are distributed across tasks.
    """

    def __init__(
        self,
        memberships: DataFrame,
        min_support: int,
        large_group: int = LARGE_GROUP_ITEMS,
        popular_class: int = POPULAR_CLASS,
        masked_groups: int = MASKED_GROUPS,
    ):
        memberships = materialize(memberships)
        self._sizes = materialize(
            memberships.groupBy("group").agg(count("*").alias("items"))
        )
        large_group_sizes = self._sizes.filter(col("items") > large_group)
        largest_ids = [
            row.group
            for row in large_group_sizes.orderBy(desc("items"), "group").take(
                masked_groups + 1
            )
        ]
        self._masks = GroupBitmasks(len(largest_ids[:masked_groups]))
        self._cuts_groups = len(largest_ids) > masked_groups
        masked_ids = lit(largest_ids[:masked_groups]).cast(
            ArrayType(memberships.schema["group"].dataType)
        )
        group_bits = memberships.sparkSession.range(1).select(
            posexplode(masked_ids).alias("bit", "group")
        )
        memberships = memberships.join(broadcast(group_bits), "group", "left")

        items = memberships.groupBy("item").agg(
            count("*").alias("size"), self._masks.of_bits("bit").alias("mask")
        )
        items = number_rows(items.filter(col("size") >= min_support), ["item"], "no")
        self._items = items.withColumn(
            "no", expr(f"floor(log2(size)) * {CLASS_WIDTH} + no")
        )
        self._pieces = materialize(
            skew_join(
                skew_join(memberships.filter("bit IS NULL"), self._items, "item"),
                large_group_sizes,
                "group",
                "left",
            )
            .groupBy(
                "group",
                expr(f"pmod(xxhash64(no), items div {large_group} + 1)").alias("piece"),
            )
            .agg(sort_array(collect_list("no")).alias("firsts"))
            .filter("piece IS NOT NULL OR size(firsts) > 1")
        )
        self._min_support = min_support
        self._first_popular = popular_class * CLASS_WIDTH

    def count_groups(self) -> int:
        return self._sizes.count()

    def frequent_sets(self) -> DataFrame:
        """Return frequent pairs and triples with their sorted ``items``, per-item ``sizes`` and ``support``."""
        counts = self._counted_pairs()
        if self._masks_suffice():
            mask_pairs = self._masks.supported_pairs(
                self._items.drop("item"), self._min_support
            )
            counts = self._include(counts, mask_pairs, "ab")
        pairs = materialize(self._with_support(counts, "ab"))

        # Apriori pruning: a triple can only be frequent if its pairs are, so extend only frequent pairs.
        group_pairs = self._partner_lists().selectExpr(
            "group", "no_a", "explode(partners) AS no_b"
        )
        frequent_pairs = materialize(
            skew_join(
                group_pairs, pairs.select("no_a", "no_b"), ["no_a", "no_b"], "left_semi"
            )
        )
        triples = skew_join(
            frequent_pairs,
            frequent_pairs.withColumnRenamed("no_b", "no_c"),
            ["group", "no_a"],
        )
        counts = (
            triples.filter("no_b < no_c")
            .groupBy("no_a", "no_b", "no_c")
            .agg(count("*").alias("walked"))
        )
        if self._masks_suffice():
            mask_pairs = pairs.filter(self._masks_cover("ab"))
            third_items = mask_pairs.selectExpr(
                "no_a", "no_b AS no_c", "mask_b AS mask_c"
            )
            candidates = salted_join(mask_pairs, third_items, "no_a", "no_b").filter(
                "no_b < no_c"
            )
            counts = self._include(
                counts, candidates.filter(self._masks_cover("abc")), "abc"
            )
        return _to_itemsets(pairs, "ab").union(
            _to_itemsets(self._with_support(counts, "abc"), "abc")
        )

    def closest_partners(self, k: int) -> DataFrame:
        """Return the top ``k`` ``item_b`` per ``item_a`` by cosine similarity, then id, ranked in ``position``."""
        tie_breaker = col("no_b") % CLASS_WIDTH
        # Use a single division so that rounding cannot make equal similarities differ.
        similarity_order = [expr("support * support / size_b").desc(), tie_breaker]
        pairs = self._with_support(self._counted_pairs(), "ab").selectExpr(
            "stack(2, no_a, no_b, size_b, no_b, no_a, size_a) AS (no_a, no_b, size_b)",
            "support",
        )
        top_pairs = top_k(pairs, ["no_a"], similarity_order, k)
        if self._masks_suffice():
            # Items with the same mask share a mask-only ranking. Fetch k + 1 to allow for the self-match.
            items = self._items.drop("item")
            id_order = col("no") % CLASS_WIDTH
            mask_neighbors = self._masks.best_partners(
                items, self._min_support, k + 1, id_order
            )
            mask_pairs = skew_join(
                self._side("a"),
                mask_neighbors.toDF("mask_a", "no_b", "size_b", "support"),
                "mask_a",
            )
            combined = top_pairs.drop("position").union(
                mask_pairs.filter("no_a != no_b").select(*pairs.columns)
            )
            candidates = combined.groupBy("no_a", "no_b", "size_b").agg(
                F.max("support").alias("support")
            )
            top_pairs = top_k(candidates, ["no_a"], similarity_order, k)
        return self._described(top_pairs.drop("size_b"), "ab")

    def _partner_lists(self) -> DataFrame:
        """Return arrays of higher-numbered items (``partners``) for each item ``no_a`` in an unmasked ``group``."""
        unchunked_lists = (
            repartition_by_keys(self._pieces.filter("piece IS NULL"), "group")
            .selectExpr("*", "posexplode(firsts) AS (place, no_a)")
            .selectExpr(
                "group",
                "no_a",
                "slice(firsts, place + 2, size(firsts)) AS partners",
                "false AS is_cut",
            )
        )
        chunks = self._pieces.filter("piece IS NOT NULL")
        chunked_lists = (
            repartition_by_keys(
                chunks.join(chunks.toDF("group", "other_piece", "seconds"), "group"),
                "group",
                "piece",
                "other_piece",
            )
            .selectExpr("*", "explode(firsts) AS no_a")
            .selectExpr(
                "group",
                "no_a",
                "filter(seconds, no -> no > no_a) AS partners",
                "true AS is_cut",
            )
        )
        return unchunked_lists.union(chunked_lists)

    def _counted_pairs(self) -> DataFrame:
        """Count the unmasked groups containing each pair ``no_a`` < ``no_b``, as ``walked``."""
        partner_lists = self._partner_lists()
        should_explode = (col("no_a") >= self._first_popular) | col("is_cut")
        exploded_pairs = partner_lists.filter(should_explode).selectExpr(
            "no_a", "explode(partners) AS no_b", "1L AS walked"
        )
        # The remaining lists are bounded in number and size per item, so collect, sort and run-length encode them.
        run_counts = (
            partner_lists.filter(~should_explode)
            .groupBy("no_a")
            .agg(expr("sort_array(flatten(collect_list(partners))) AS met"))
            .filter("size(met) > 0")
            .withColumn(
                "begins",
                expr(
                    "filter(sequence(0, size(met) - 1), i -> i = 0 OR met[i] != met[i - 1])"
                ),
            )
            .selectExpr("*", "posexplode_outer(begins) AS (run, begin)")
            .selectExpr(
                "no_a",
                "met[begin] AS no_b",
                "coalesce(get(begins, run + 1), size(met)) - begin AS walked",
            )
        )
        total = F.sum("walked").alias("walked")
        if self._cuts_groups:
            return run_counts.union(exploded_pairs).groupBy("no_a", "no_b").agg(total)
        return run_counts.union(exploded_pairs.groupBy("no_a", "no_b").agg(total))

    def _masks_suffice(self) -> bool:
        """Return whether an itemset can reach the minimum support from masked groups alone."""
        return self._masks.groups >= self._min_support

    def _shared_bits(self, suffixes: str) -> str:
        return self._masks.shared(*(f"mask_{suffix}" for suffix in suffixes))

    def _masks_cover(self, suffixes: str) -> str:
        return f"{self._shared_bits(suffixes)} >= {self._min_support}"

    def _side(self, suffix: str) -> DataFrame:
        return self._items.toDF(*(f"{name}_{suffix}" for name in self._items.columns))

    def _include(
        self, counts: DataFrame, candidates: DataFrame, suffixes: str
    ) -> DataFrame:
        """Add candidates missing from ``counts`` with a count of 0."""
        key_cols = [f"no_{suffix}" for suffix in suffixes]
        combined = counts.unionByName(
            candidates.select(*key_cols, lit(0).alias("walked"))
        )
        return combined.groupBy(*key_cols).agg(F.max("walked").alias("walked"))

    def _described(self, itemsets: DataFrame, suffixes: str) -> DataFrame:
        """Join the item, size and mask columns for each single-letter column suffix in ``suffixes``."""
        for suffix in suffixes:
            itemsets = skew_join(itemsets, self._side(suffix), f"no_{suffix}")
        return itemsets

    def _with_support(self, counts: DataFrame, suffixes: str) -> DataFrame:
        """Add the total ``support`` across masked and unmasked groups, and drop itemsets below the minimum."""
        candidates = counts.filter(
            col("walked") + self._masks.groups >= self._min_support
        )
        support = expr(f"walked + {self._shared_bits(suffixes)}")
        itemsets = self._described(candidates, suffixes).withColumn("support", support)
        return itemsets.filter(col("support") >= self._min_support).drop("walked")


def _to_itemsets(combinations: DataFrame, suffixes: str) -> DataFrame:
    items, sizes = (
        array(*(f"{name}_{suffix}" for suffix in suffixes)) for name in ("item", "size")
    )
    return combinations.select(
        sort_array(items).alias("items"), sizes.alias("sizes"), "support"
    )
