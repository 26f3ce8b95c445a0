"""Item similarity search over bitmasks that encode membership in large groups.

With a few dozen large groups nearly every item has a unique mask, so there are as many mask pairs as item pairs.
To avoid shuffling those pairs, candidates are packed into tiles and each query mask is replicated once per tile.
Tiles are pruned by their summary statistics before being exploded, and only qualifying candidates are shuffled.

Items have a number ``no``, a ``size``, and a ``mask`` stored as an array of 64-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, inline, struct

from playmart.operators.ranking import number_rows, top_k
from playmart.operators.skew import get_shuffle_partitions, repartition_by_keys
from playmart.sources.scratch import materialize

WORD_BITS = 64
TILE_ITEMS = 2048
# Initial batch size and growth factor. Candidates with the highest score upper bound are evaluated first.
FIRST_PARTNERS = 64
WAVE_GROWTH = 8


@dataclass(frozen=True)
class GroupBitmasks:
    """Operations on bitmasks with one bit per group, where ``groups`` is the number of groups."""

    groups: int

    @property
    def words(self) -> range:
        return range(max(1, -(-self.groups // WORD_BITS)))

    def of_bits(self, bit_col: str) -> Column:
        """Aggregate a nullable column of bit positions into a bitmask."""
        words = (
            f"bit_or(if({bit_col} div {WORD_BITS} = {n}, shiftleft(1L, {bit_col} % {WORD_BITS}), 0))"
            for n in self.words
        )
        return expr(f"array({', '.join(words)})")

    def shared(self, *masks: str) -> str:
        """Return a SQL expression that counts the bits set in all the given masks."""
        return " + ".join(
            f"bigint(bit_count({' & '.join(f'{mask}[{n}]' for mask in masks)}))"
            for n in self.words
        )

    def supported_pairs(self, items: DataFrame, min_support: int) -> DataFrame:
        """Return every pair ``no_a`` < ``no_b`` that shares at least ``min_support`` masked groups."""
        eligible = number_rows(
            items.filter(f"{self.shared('mask')} >= {min_support}"),
            ["mask", "no"],
            "rank",
            after=-1,
        )
        queries = eligible.selectExpr("no AS no_a", "mask AS mask_a", "rank AS rank_a")
        pairs = self._meet(
            queries,
            eligible,
            eligible.count(),
            f"last_rank > rank_a AND most_shared >= {min_support}",
        )
        return pairs.filter(f"rank > rank_a AND support >= {min_support}").selectExpr(
            "least(no_a, no) AS no_a", "greatest(no_a, no) AS no_b"
        )

    def best_partners(
        self, items: DataFrame, min_support: int, k: int, tie_breaker: Column
    ) -> DataFrame:
        """Return the top ``k`` items ``no`` for each distinct ``mask_a``, scored by ``support**2 / size``.

        Ties are broken by ``tie_breaker``, ascending. After each batch, a mask's k-th score becomes the threshold
        that later candidates must beat, and the mask is pruned once no remaining candidate can.
        """
        eligible = items.filter(f"{self.shared('mask')} >= {min_support}").withColumn(
            "turn", tie_breaker
        )
        # Among candidates with the same mask the least frequent score highest, so only k per mask are needed.
        candidates = top_k(eligible, ["mask"], ["size", "turn"], k).withColumn(
            "most", expr(self.shared("mask"))
        )
        candidates = candidates.withColumn("promise", expr("most * most / size"))
        candidates = number_rows(
            candidates, [desc("promise"), "turn"], "rank", after=-1
        )
        masks = candidates.filter("position = 1").selectExpr("mask AS mask_a")

        tile_upper_bound = "least(most_shared * most_shared / least_size, most_shared)"
        tile_filter = f"most_shared >= {min_support} AND {tile_upper_bound} >= floor"
        top_matches = None
        queries = masks.selectExpr("*", "0D AS floor", "0L AS floor_turn")
        start, stop = 0, max(FIRST_PARTNERS, k)
        while True:
            batch = candidates.filter(col("rank").between(start, stop - 1)).withColumn(
                "rank", col("rank") - start
            )
            batch_size, batch_upper_bound = batch.agg(
                count("*"), F.max("promise")
            ).first()
            if top_matches is not None and not batch_size:
                return top_matches.select("mask_a", "no", "size", "support")
            batch_matches = (
                self._meet(
                    queries.filter(col("floor") <= batch_upper_bound),
                    batch,
                    batch_size,
                    tile_filter,
                )
                .selectExpr("*", "support * support / size AS score")
                .filter(
                    f"support >= {min_support} AND (score > floor OR score = floor AND turn < floor_turn)"
                )
                .select("mask_a", "no", "size", "turn", "support", "score")
            )
            combined = (
                batch_matches
                if top_matches is None
                else batch_matches.unionByName(top_matches.drop("position"))
            )
            top_matches = materialize(
                top_k(combined, ["mask_a"], [desc("score"), "turn"], k)
            )
            thresholds = top_matches.filter(col("position") == k).selectExpr(
                "mask_a", "score AS floor", "turn AS floor_turn"
            )
            queries = masks.join(thresholds, "mask_a", "left").fillna(0)
            start, stop = stop, stop * WAVE_GROWTH

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        num_candidates: int,
        tile_filter: str,
    ) -> DataFrame:
        """Join each query to the candidates, ranked 0 to ``num_candidates - 1``, in tiles that pass ``tile_filter``.

        Adds ``support``, the overlap of ``mask_a`` and the candidate's mask. Callers must filter before shuffling.
        """
        last_tile = max(0, num_candidates - 1) // TILE_ITEMS
        num_salts = -(-get_shuffle_partitions(queries) // (last_tile + 1))
        tiles = candidates.groupBy(expr(f"rank div {TILE_ITEMS} AS tile")).agg(
            expr(
                f"array({', '.join(f'bit_or(mask[{n}])' for n in self.words)}) AS any_mask"
            ),
            expr(f"max({self.shared('mask')}) AS most_groups"),
            F.min("size").alias("least_size"),
            F.max("rank").alias("last_rank"),
            collect_list(struct(*candidates.columns)).alias("partners"),
        )
        # Replicate each tile and salt the queries to keep full parallelism when there are few tiles.
        tiles = tiles.withColumn(
            "lane", expr(f"explode(sequence(0L, {num_salts - 1}))")
        )
        salted_queries = queries.selectExpr(
            "*",
            f"pmod(xxhash64(*), {num_salts}) AS lane",
            f"explode(sequence(0L, {last_tile})) AS tile",
        )
        return (
            repartition_by_keys(salted_queries, "tile", "lane")
            .join(tiles, ["tile", "lane"])
            .withColumn(
                "most_shared",
                expr(f"least({self.shared('mask_a', 'any_mask')}, most_groups)"),
            )
            .filter(tile_filter)
            .select(*queries.columns, inline("partners"))
            .withColumn("support", expr(self.shared("mask_a", "mask")))
        )
