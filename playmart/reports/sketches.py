"""Sketch-based approximations of aggregates that would need a large shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from playmart.operators.catalog import (
    get_listed_genres,
    get_primary_genres,
    get_track_credits,
)
from playmart.operators.plays import find_starts, filter_play_events
from playmart.operators.ranking import number_rows
from playmart.operators.skew import explode_range, skew_join
from playmart.schemas import BIGINT, BINARY, DATE, STRING, Table, columns
from playmart.sources.scratch import materialize

# Sketches hold at most 2^13 registers or hashes, for a standard error of about 1.1%.
SKETCH_LOG_SIZE = 13

PERCENTILES = (10, 25, 50, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

HEAVY_HITTER_FIELDS = ("track_id", "user_id", "ipv4")
# The count error is under 0.03% of the rows, so this includes every value with a 0.5% share and none below 0.4%.
HEAVY_HITTER_MIN_SHARE = 0.0045
MAX_TRACKED_ITEMS = 10_000
MERGE_TASKS = 128

ARTIST_AUDIENCES = Table(
    "artist_day_audiences",
    columns(artist=STRING, day=DATE, starts=BIGINT, audience=BINARY, month=DATE),
    partition="month",
)


def build_daily_audience_sketches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count play starts and build a HyperLogLog sketch of their users for each artist and day."""
    return (
        skew_join(find_starts(events), get_track_credits(catalog), "track_id")
        .groupBy("artist", "day")
        .agg(
            count("*").alias("starts"),
            hll_sketch_agg(xxhash64("user_id"), SKETCH_LOG_SIZE).alias("audience"),
        )
        .withColumn("month", trunc("day", "month"))
    )


def estimate_period_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into each artist's starts and estimated listeners, per month and overall ('all')."""
    periods = expr(
        "explode(array(format_string('%04d-%02d', year(day), month(day)), 'all'))"
    )
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("artist", "period")
        .agg(
            F.sum("starts").alias("starts"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
        )
    )


def estimate_duration_quantiles(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate listen duration percentiles for each genre."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    genre_stats = (
        skew_join(listens, get_primary_genres(catalog), "track_id")
        .groupBy("genre")
        .agg(
            count("*").alias("listens"),
            percentile_approx("listen_ms", probabilities, QUANTILE_ACCURACY).alias(
                "duration_ms"
            ),
        )
        .withColumn("pct", lit(list(PERCENTILES)))
    )
    percentiles = genre_stats.select(
        "genre", "listens", inline(arrays_zip("pct", "duration_ms"))
    )
    return percentiles.select("genre", "pct", "listens", "duration_ms")


def find_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find the tracks, users and IP addresses that each account for about 0.5% or more of the events.

    Each scan task builds one frequent-items sketch per field, and the sketches are merged in two stages.
    """
    field_values = events.unpivot(
        [], list(HEAVY_HITTER_FIELDS), "field", "value"
    ).filter("value IS NOT NULL")
    partial_sketches = (
        field_values.withColumn("merge_task", spark_partition_id() % MERGE_TASKS)
        .groupBy("field", "merge_task")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch"),
        )
    )
    merged = partial_sketches.groupBy("field").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    top_k = f"inline(approx_top_k_estimate(sketch, {int(2 / HEAVY_HITTER_MIN_SHARE)})) AS (value, events)"
    return merged.selectExpr("field", top_k, "total").filter(
        col("events") >= col("total") * HEAVY_HITTER_MIN_SHARE
    )


def estimate_genre_overlaps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres using Theta sketches."""
    audience_sketches = (
        skew_join(filter_play_events(events), get_listed_genres(catalog), "track_id")
        .groupBy("genre")
        .agg(theta_sketch_agg(xxhash64("user_id"), SKETCH_LOG_SIZE).alias("audience"))
    )
    genres = number_rows(materialize(audience_sketches), ["genre"], "number")
    df_a, df_b = (
        genres.toDF(*(f"{name}_{suffix}" for name in genres.columns)) for suffix in "ab"
    )
    pairs = skew_join(
        explode_range(df_b, ["number_b"], lit(1), col("number_b") - 1, "number_a"),
        df_a,
        "number_a",
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_LOG_SIZE)
    )
    overlap = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return pairs.select(
        "genre_a",
        "genre_b",
        union_size.alias("either_listeners"),
        least(overlap, union_size).alias("shared_listeners"),
    )
