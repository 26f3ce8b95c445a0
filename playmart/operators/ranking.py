"""Distributed row numbering and ranking that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.operators.ordered import (
    detect_hot_groups,
    with_lookback_columns,
    sum_before,
)
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``. ``order_by`` must not have ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row per partition
    is collected to the driver, to offset each partition by the row counts of the preceding ones.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(index_cols)
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_row_id
        after += row_count
    row_number = expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(output_col, row_number).drop(*index_cols)


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark pushes the ``row_number`` limit below the shuffle (for ``k`` up to 1,000), so even the largest
    group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output_col, position).filter(col(output_col) <= k)


def rank_descending(
    rows: DataFrame, keys: list[str], value_col: str, rank_col: str, size_col: str
) -> DataFrame:
    """Rank rows within each group by numeric ``value_col``, descending, and add the group size. Ties share a rank.

    Only the distinct values in each group are sorted, so this scales to any number of tied rows.
    """
    rows = materialize(rows)
    value_counts = (
        rows.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_order", -col(value_col))
    )
    ranked = with_lookback_columns(
        value_counts,
        detect_hot_groups(rows, *keys),
        ["_order"],
        _ahead=sum_before("_rows"),
    )
    ranked = ranked.select(*keys, value_col, (col("_ahead") + 1).alias(rank_col))
    ranked_with_size = skew_join(
        ranked, rows.groupBy(*keys).agg(count("*").alias(size_col)), keys
    )
    return skew_join(rows, ranked_with_size, [*keys, value_col])


def best_by(value_col: str, score_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``score_col``, breaking ties by the smallest value."""
    return expr(
        f"min(struct(-{score_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )[value_col]
