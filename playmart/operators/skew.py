"""Joins and explodes that keep work distributed across the cluster when keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

RANGE_CHUNK = 1024
TILE_ROWS = 1024
# About 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000


def skew_join(
    df: DataFrame, dimension: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Build an equi-join that lets adaptive query execution (AQE) split the skewed partitions of ``df``.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing downstream relies
    on the join's partitioning. Grouping by the join key just before the join, or downstream of it, silently
    disables the optimization. Also joining on the key's hash prevents both cases. No join hint is used: Spark
    broadcasts the dimension if it is below the broadcast threshold and shuffles it otherwise.
    """
    keys = [keys] if isinstance(keys, str) else keys
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, dimension)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df`` before a shuffle. The caller must still do the exact match.

    Triggers a count of ``keys_df``. If it is small enough, its key hashes are broadcast; otherwise all rows are kept.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    key_hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_wanted")))
    return df.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies rows or work.

    AQE sizes partitions by their input, so without an explicit count it would coalesce them before the expensive step.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    The work per key is the product of its row counts on both sides, which AQE can't infer from input sizes.
    The left rows of each hot key are hashed into salt buckets on ``salt_by``, and the right rows replicated to each.
    """
    hot_keys = (
        left.groupBy(key)
        .agg(ceil(count("*") / TILE_ROWS).alias("_tiles"))
        .filter("_tiles > 1")
    )
    left, right = (
        skew_join(side, hot_keys, key, "left").fillna(1, ["_tiles"])
        for side in (left, right)
    )
    left = left.withColumn("_tile", pmod(xxhash64(salt_by), "_tiles"))
    right = right.withColumn("_tile", expr("explode(sequence(0, _tiles - 1))"))
    return (
        repartition_by_keys(left, key, "_tile")
        .join(right, [key, "_tile"])
        .drop("_tile", "_tiles")
    )


def explode_range(
    df: DataFrame, keys: list[str], first: Column, last: Column, name: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` through ``last``. An empty range yields no rows.

    Long ranges are split into chunks and distributed across tasks. ``keys`` uniquely identify an input row.
    """
    with_bounds = df.withColumns(
        {"_first": first.cast("long"), "_last": last.cast("long")}
    )
    chunks = with_bounds.filter("_first <= _last").withColumn(
        "_first", expr(f"explode(sequence(_first, _last, {RANGE_CHUNK}))")
    )
    range_values = expr(
        f"explode(sequence(_first, least(_last, _first + {RANGE_CHUNK - 1})))"
    )
    return (
        repartition_by_keys(chunks, *keys, "_first")
        .withColumn(name, range_values)
        .drop("_first", "_last")
    )
