"""DataFrame helpers shared by the corpus operators. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    xxhash64,
)

from playmart.session import session_settings
from playmart.sources.scratch import materialize

# About 64 MB as a hash table with a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000
# Ids may be null or duplicated, so rows are identified by a composite key of id and text hash.
ROW_KEY = ("doc_id", "text_hash")


def settle(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared directory and immediately clean up its shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, outlive_scope)


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text`` of each document."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def skew_join_condition(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Build a join condition that lets adaptive query execution split hot keys.

    Spark splits a skewed join only if it shares no shuffle with an upstream or downstream aggregation. Also
    comparing the hash of the keys guarantees a separate shuffle.
    """
    return reduce(
        and_,
        (a.eqNullSafe(b) for a, b in zip(left, right)),
        xxhash64(*left) == xxhash64(*right),
    )


def join_details(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which must have one row per key. ``df`` may be skewed on any key."""
    lookup_keys = [f"_their_{key}" for key in keys]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(
        lookup_df, skew_join_condition([*map(col, keys)], [*map(col, lookup_keys)]), how
    ).drop(*lookup_keys)


def filter_by_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``keys`` appear in ``keys_df``, or exclude them with ``left_anti``.

    ``keys_df`` is counted first, so ``df`` is shuffled only if ``keys_df`` is too large to broadcast.
    """
    keys_df = keys_df.toDF(*(f"_listed_{name}" for name in keys_df.columns))
    condition = skew_join_condition(keys, [keys_df[name] for name in keys_df.columns])
    return df.join(broadcast_if_small(keys_df, keys_df.count()), condition, how)


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags`` (``ROW_KEY`` and ``kept`` columns), preserving the schema of ``docs``.

    Documents with no flag are retained. Rows with the same id and text are deduplicated to one if any is ``kept``.
    """
    flags_by_key = keep_flags.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = settle(flags_by_key.filter("NOT kept OR rows > 1"))
    join_keys = [docs["doc_id"].cast("long"), xxhash64(docs["text"])]
    unaffected_docs = filter_by_keys(
        docs, join_keys, affected_keys.select(*ROW_KEY), "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_keys(docs, join_keys, duplicate_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )
