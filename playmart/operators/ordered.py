"""Skew-tolerant window functions.

A standard window sorts each group in one task, which fails for a shop account or a looping bot that produces a
large share of the log. Here, regular groups still use a standard window at the cost of one shuffle. Hot groups,
detected by sampling, are range-partitioned into slices instead, and each slice is seeded with one row that
summarizes the preceding slices. Both strategies give the same result; sampling only selects the strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from playmart.operators.skew import get_shuffle_partitions
from playmart.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.playmart.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 250_000
SAMPLED_ROWS_PER_HOT_GROUP = 100


@dataclass(frozen=True)
class GroupSpec:
    """Grouping columns, with a predicate matching the rows of hot groups if there are any.

    Group sizes were estimated on the ``measured`` columns, and the ``finer`` columns may subdivide the groups.
    ``parts`` describes subgroups whose sizes were estimated from the same sample.
    """

    measured: tuple[str, ...]
    is_hot: Column | None = None
    finer: tuple[str, ...] = ()
    parts: GroupSpec | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return self.measured + self.finer

    def split_by(self, *keys: str) -> GroupSpec:
        """Return a spec with additional grouping keys. A subgroup can only be hot if its parent group is."""
        if (
            self.is_hot is not None
            and self.parts
            and self.parts.measured == self.keys + keys
        ):
            return self.parts
        return replace(self, finer=self.finer + keys)


def detect_hot_groups(
    rows: DataFrame, *keys: str, then_by: str | None = None
) -> GroupSpec:
    """Sample the keys to find groups larger than both the configured threshold and the average partition size.

    There are therefore fewer hot groups than shuffle partitions. The result also applies to any DataFrame derived
    from ``rows`` without fan-out, so prefer calling this on a plain scan. The same pass estimates the sizes of the
    subgroups defined by ``then_by``.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    num_partitions = get_shuffle_partitions(rows)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    levels = [keys, (*keys, then_by)] if then_by else [keys]
    hashes = [f"xxhash64({', '.join(level)})" for level in levels]
    # An extra level with a null key counts the total sample size.
    sample = rows.select(*levels[-1]).sample(fraction, seed=0)
    grouped = sample.selectExpr(
        f"posexplode(array({', '.join(hashes)}, NULL)) AS (level, key)"
    ).groupBy("level", "key")
    top_counts = (
        grouped.count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(len(levels) * num_partitions + 1)
    )

    def build_group_spec(level: int) -> GroupSpec:
        hot_keys = [
            f"{key}L"
            for key_level, key, size in top_counts
            if key_level == level and size * num_partitions > top_counts[0]["count"]
        ]
        return GroupSpec(
            levels[level],
            expr(f"{hashes[level]} IN ({', '.join(hot_keys)})") if hot_keys else None,
        )

    return replace(build_group_spec(0), parts=build_group_spec(1) if then_by else None)


@dataclass(frozen=True)
class LookbackSpec:
    """A window computation over the preceding rows of a group.

    ``over`` builds the window expression. ``summary`` aggregates a slice, given its sort key, into the single
    value to carry forward to later slices.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(column: str) -> LookbackSpec:
    """Return a lookback for the previous row's value (lag), null for a group's first row."""
    return LookbackSpec(column, lambda name, window: lag(name).over(window), max_by)


def sum_before(column: str) -> LookbackSpec:
    """Return a lookback for the running sum of preceding rows, 0 for a group's first row."""
    return LookbackSpec(
        column,
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_frame(window)), lit(0)
        ),
        lambda name, _: F.sum(name),
    )


def max_before(column: str) -> LookbackSpec:
    """Return a lookback for the running maximum of preceding rows, null for a group's first row."""
    return LookbackSpec(
        column,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda name, _: F.max(name),
    )


def with_lookback_columns(
    rows: DataFrame,
    groups: GroupSpec,
    order_by: Sequence[str],
    **lookbacks: LookbackSpec,
) -> DataFrame:
    """Add one column per lookback. ``order_by`` sorts each group ascending, nulls first, and must not have ties."""
    if groups.is_hot is None:
        return _lookback_single_window(rows, groups, order_by, lookbacks)
    regular_rows = _lookback_single_window(
        rows.filter(~groups.is_hot), groups, order_by, lookbacks
    )
    return regular_rows.unionByName(
        _lookback_sliced(rows.filter(groups.is_hot), groups.keys, order_by, lookbacks)
    )


def distinct_within(rows: DataFrame, groups: GroupSpec) -> DataFrame:
    """Deduplicate rows. If there are no hot groups, downstream per-group operations reuse the same shuffle."""
    return (
        rows.repartition(*groups.measured) if groups.is_hot is None else rows
    ).distinct()


def with_previous(
    rows: DataFrame, groups: GroupSpec, order_by: Sequence[str]
) -> DataFrame:
    """Select the key and sort columns, and add a lagged ``prev_<column>`` for each sort column.

    Duplicate rows are allowed. Range partitioning cannot split them, so in hot groups they are collapsed, and
    the added ``copies`` column holds the number of input rows that each output row represents.
    """
    rows = rows.select(*groups.keys, *order_by)
    lookbacks = {f"prev_{column}": previous(column) for column in order_by}
    regular_rows = rows if groups.is_hot is None else rows.filter(~groups.is_hot)
    regular_rows = _lookback_single_window(
        regular_rows, groups, order_by, lookbacks
    ).selectExpr("*", "1L AS copies")
    if groups.is_hot is None:
        return regular_rows

    deduplicated = (
        rows.filter(groups.is_hot)
        .groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
    )
    # The first occurrence takes its lag values from the preceding row. Its duplicates use their own values.
    hot_rows = (
        _lookback_sliced(deduplicated, groups.keys, order_by, lookbacks)
        .withColumn(
            "_is_first",
            expr("explode(if(copies > 1, array(true, false), array(true)))"),
        )
        .withColumns(
            {
                f"prev_{column}": expr(f"if(_is_first, prev_{column}, {column})")
                for column in order_by
            }
        )
        .withColumn("copies", expr("if(_is_first, 1, copies - 1)"))
        .drop("_is_first")
    )
    return regular_rows.unionByName(hot_rows)


def _lookback_single_window(
    rows: DataFrame,
    groups: GroupSpec,
    order_by: Sequence[str],
    lookbacks: dict[str, LookbackSpec],
) -> DataFrame:
    if groups.finer:
        # Partition by the measured keys so later aggregations on them avoid a shuffle. Lead with a hash because
        # the sort is fastest when its first key alone distinguishes the subgroups.
        rows, window = rows.repartition(*groups.measured), Window.partitionBy(
            xxhash64(*groups.keys), *groups.keys
        )
    else:
        window = Window.partitionBy(*groups.keys)
    return rows.withColumns(
        {
            name: spec.over(spec.column, window.orderBy(*order_by))
            for name, spec in lookbacks.items()
        }
    )


def _lookback_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookbacks: dict[str, LookbackSpec],
) -> DataFrame:
    def apply_lookbacks(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: spec.over(name, window) for name, spec in lookbacks.items()}
        )

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced = sliced.withColumns(
        {name: col(spec.column) for name, spec in lookbacks.items()}
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            spec.summary(name, struct(*order_by)).alias(name)
            for name, spec in lookbacks.items()
        )
    )
    seeds = apply_lookbacks(summaries, Window.partitionBy(*keys).orderBy("_slice"))
    seeded = sliced.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    # Hash partitioning would put several slices in one task and leave others idle.
    seeded = seeded.repartitionById(get_shuffle_partitions(rows), "_slice")
    seed_first_window = Window.partitionBy(*keys, "_slice").orderBy(
        "_is_row", *order_by
    )
    return (
        apply_lookbacks(seeded, seed_first_window)
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
