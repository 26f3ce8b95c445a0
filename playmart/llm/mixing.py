"""Mix sources to target weights using deterministic hash-based sampling.

Every document gets a fixed sampling hash. A source contributes as many full passes as fit its target, plus the
documents whose hash is below a threshold. That threshold comes from a histogram of word counts by source and hash
prefix; only the bucket in which the target is reached is then refined with more bits. No documents are sorted, a
source of any size shuffles one bounded histogram per task, and the sources are never collected to the driver.

The hashes don't depend on the budget, so the mixes are nested: a smaller one is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from playmart.llm.tables import join_details, skew_join_condition, settle, text_or_empty
from playmart.operators.ranking import number_rows
from playmart.sources.scratch import scratch_scope

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BUCKET_BITS = 12

Weights = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weights:
    """Assign weights by source name; the key ``None`` matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [asc_nulls_last("source")], "rank", after=-1)
        return ranked.withColumn(
            "weight", array(*map(lit, weights))[col("rank") % len(weights)]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Sources share a word budget by weight. Each is capped at ``max_passes``, and any shortfall is redistributed."""

    weights: Weights
    max_passes: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float] = (1.0,)
) -> DataFrame:
    """Build a sampling plan with one row per document and budget. A budget is a multiple of the corpus word count.

    Returns ``doc_id``, ``source``, ``budget``, the document's ``size`` in words, its source's ``source_size`` and
    ``target``, and the ``copies`` and words (``taken``) that it contributes to the mix. A source misses its target by
    at most half a document. Rows with the same id and text share a hash, so they count as one document for this bound.
    The null source is treated like any other. A source with no weight or no words contributes nothing.
    """
    sizes = settle(_sizes(docs, config))
    planned = join_details(sizes, _compute_quotas(sizes, config, budgets), ["source"])
    copies = _copy_count(col("draw"), planned)
    columns = ["doc_id", "source", "budget", "size", "source_size", "target"]
    return planned.select(
        *columns, copies.alias("copies"), (copies * col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, config: MixConfig, budget: float = 1.0) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once per copy that ``plan_mix`` assigns to it."""
    with scratch_scope():
        quotas = settle(
            _compute_quotas(settle(_sizes(docs, config)), config, [budget]),
            outlive_scope=True,
        )
    joined = docs.join(
        quotas, skew_join_condition([docs["source"]], [quotas["source"]])
    )
    copies = _copy_count(_sampling_hash(docs, config), quotas).cast("int")
    return joined.select(inline(array_repeat(struct(docs["*"]), copies)))


def _sampling_hash(docs: DataFrame, config: MixConfig) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), docs["doc_id"], docs["text"]), 64 - DRAW_BITS
    )


def _copy_count(sampling_hash: Column, quotas: DataFrame) -> Column:
    return quotas["passes"] + (sampling_hash < quotas["threshold"]).cast("long")


def _sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    return docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_hash(docs, config).alias("draw"),
    )


def _compute_quotas(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute and materialise each source's ``target``, full ``passes`` and ``threshold`` for each budget."""
    if not budgets or min(budgets) < 0 or config.max_passes < 1:
        raise ValueError("a mix needs a budget, none below 0, and one pass at least")
    with scratch_scope():
        sources = config.weights(
            settle(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        sources = sources.withColumns(
            {
                "weight": expr("greatest(double(weight), 0D)"),
                "ceiling": col("source_size") * config.max_passes,
            }
        )
        levels = [
            struct(
                lit(budget).alias("budget"),
                lit(_solve_words_per_weight(sources, budget)).alias("level"),
            )
            for budget in sorted(set(map(float, budgets)))
        ]
        targets = (
            sources.select("*", inline(array(*levels)))
            .selectExpr(
                "source",
                "budget",
                "source_size",
                "least(weight * level, double(ceiling)) AS target",
            )
            .selectExpr(
                "*", "coalesce(floor(try_divide(target, source_size)), 0) AS passes"
            )
        )
        remainders = targets.selectExpr(
            "source", "budget", "target - passes * source_size AS wanted"
        ).filter("wanted > 0")
        quotas = join_details(
            targets,
            _compute_sampling_thresholds(sizes, remainders),
            ["source", "budget"],
            "left",
        )
        return settle(
            quotas.fillna(0, ["threshold"]).hint("rebalance"), outlive_scope=True
        )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Use water-filling to find the words per unit of weight at which the capped targets sum to the budget."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (
            col("weight") * words_per_weight >= col("ceiling")
        )
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("ceiling")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _compute_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold whose sample is closest to ``wanted`` words."""
    window = Window.partitionBy("source", "budget").orderBy("bucket")
    boundaries = remainders.withColumn("bucket", lit(0).cast("long"))
    for remaining_bits in range(DRAW_BITS, 0, -BUCKET_BITS):
        bucketed = sizes.filter("size > 0").withColumn(
            "bucket", shiftright("draw", remaining_bits)
        )
        candidates = join_details(
            bucketed,
            boundaries.select("source", "bucket", "budget", "wanted"),
            ["source", "bucket"],
        )
        sub_bucket = shiftright("draw", remaining_bits - BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("source", "budget", "wanted", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        words_before = F.sum("words").over(window) - col("words")
        refined = histogram.withColumn("wanted", col("wanted") - words_before).filter(
            "wanted >= 0 AND wanted < words"
        )
        boundaries = settle(refined)
        if boundaries.filter("lowest < highest").isEmpty():
            break
    return boundaries.selectExpr(
        "source", "budget", "lowest + if(2 * wanted >= words, 1, 0) AS threshold"
    )
