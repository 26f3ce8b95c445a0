"""Performance reports for artists, tracks and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    floor,
    lag,
    row_number,
    trunc,
    when,
)

from playmart.functions.times import date_key
from playmart.operators.catalog import get_primary_genres, get_track_details
from playmart.operators.plays import (
    SKIP_THRESHOLD_MS,
    find_starts,
    aggregate_track_totals,
)
from playmart.operators.ranking import best_by, rank_descending, top_k
from playmart.operators.skew import skew_join
from playmart.reports.listeners import aggregate_artist_listens

CHART_LENGTH = 50


def compute_artist_summaries(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute listening totals, exact distinct and returning listener counts, and the top track per artist and year."""
    user_keys = ["artist", "year", "user_id"]
    track_keys = ["artist", "year", "track_id"]
    totals = (
        aggregate_artist_listens(listens, catalog, "year")
        .groupingSets([user_keys, track_keys], *user_keys, "track_id")
        .agg(
            F.sum("listens").alias("listens"),
            F.sum("listen_ms").alias("listen_ms"),
            (F.min("first_day") < F.max("last_day")).alias("came_back"),
        )
    )
    return totals.groupBy("artist", "year").agg(
        expr("sum(listens) FILTER (WHERE track_id IS NOT NULL)").alias("listens"),
        expr("sum(listen_ms) FILTER (WHERE track_id IS NOT NULL)").alias("listen_ms"),
        count("user_id").alias("listeners"),
        count("track_id").alias("tracks"),
        expr("count(user_id) FILTER (WHERE came_back)").alias("returning_listeners"),
        best_by("track_id", "listens").alias("top_track_id"),
    )


def find_top_fans(
    listens: DataFrame, catalog: DataFrame, percent: int = 1
) -> DataFrame:
    """Return the top ``percent`` of each artist's yearly listeners by listening time, rounding up and keeping ties."""
    fans = (
        aggregate_artist_listens(listens, catalog, "year")
        .groupBy("artist", "year", "user_id")
        .agg(F.sum("listen_ms").alias("listen_ms"))
    )
    return (
        rank_descending(fans, ["artist", "year"], "listen_ms", "fan_rank", "audience")
        .filter((col("fan_rank") - 1) * 100 < col("audience") * percent)
        .select("artist", "year", "user_id", "listen_ms", "fan_rank", "audience")
    )


def build_weekly_chart(
    events: DataFrame, catalog: DataFrame, top_n: int = CHART_LENGTH
) -> DataFrame:
    """Return each week's ``top_n`` tracks by distinct listeners, with their chart history."""
    weekly_totals = (
        find_starts(events)
        .groupBy(trunc("day", "week").alias("week_start"), "track_id")
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("starts"))
    )
    chart = top_k(
        weekly_totals,
        ["week_start"],
        [desc("listeners"), desc("starts"), "track_id"],
        top_n,
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = (
        datediff("week_start", lag("week_start").over(track_window)) == 7
    )
    return chart.join(
        get_track_details(catalog, "track_name"), "track_id", "left"
    ).select(
        "week_start",
        "position",
        "track_id",
        "track_name",
        "listeners",
        "starts",
        when(charted_last_week, lag("position").over(track_window)).alias(
            "previous_position"
        ),
        row_number().over(track_window).alias("weeks_on_chart"),
        F.min("position").over(track_window).alias("peak_position"),
    )


def compute_genre_rollup(
    listens: DataFrame, catalog: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """Roll up listens by year, month and genre, for tracks in the catalog and dates in ``dim_dates``."""
    # Small enough to broadcast: one row per day.
    calendar = broadcast(
        dim_dates.selectExpr(
            "full_date AS day", "int(year) AS year", "int(month) AS month"
        )
    )
    listens = listens.drop("year").join(calendar, "day")
    genres = get_track_details(catalog, "track_genre").withColumnRenamed(
        "track_genre", "genre"
    )
    return (
        skew_join(aggregate_track_totals(listens, "year", "month"), genres, "track_id")
        .rollup("year", "month", "genre")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'genre', 'month', 'year', 'total')"
            ).alias("level"),
            F.sum("listens").alias("listens"),
            F.sum("listen_ms").alias("listen_ms"),
            count_distinct("user_id").alias("listeners"),
            count_distinct("track_id").alias("tracks"),
        )
        .select(
            "level",
            "year",
            "month",
            "genre",
            "listens",
            "listen_ms",
            "listeners",
            "tracks",
        )
    )


def compute_genre_demographics(
    listens: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Break down each genre's audience by sex and ten-year age bucket as of the listen date."""
    # The difference between two yyyyMMdd keys, floor-divided by 10,000, is the number of completed years.
    age_decade = (
        floor((date_key("day") - date_key("birthdate")) / 100_000).cast("int") * 10
    )
    enriched_totals = skew_join(
        aggregate_track_totals(listens, "day"), get_primary_genres(catalog), "track_id"
    )
    return (
        skew_join(enriched_totals, profiles, "user_id", "left")
        .groupBy(
            "genre",
            "sex",
            when(col("birthdate") <= col("day"), age_decade).alias("age_decade"),
        )
        .agg(
            count_distinct("user_id").alias("listeners"),
            F.sum("listen_ms").alias("listen_ms"),
        )
        .withColumn(
            "share", expr("listen_ms / sum(listen_ms) OVER (PARTITION BY genre)")
        )
    )


def compute_completion_rates(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute skips, completions (at least 90% played) and mean completion for each catalog track."""
    listens = skew_join(listens, get_track_details(catalog, "duration_ms"), "track_id")
    agg_exprs = (
        "count(*) AS listens",
        f"count_if(listen_ms < {SKIP_THRESHOLD_MS}) AS skips",
        "sum(if(duration_ms > 0, int(listen_ms >= duration_ms - duration_ms div 10), NULL)) AS completions",
        "avg(if(duration_ms > 0, least(listen_ms / duration_ms, 1), NULL)) AS mean_completion",
    )
    return listens.groupBy("track_id", "duration_ms").agg(*map(expr, agg_exprs))
