"""Per-listener year-in-review reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
    trunc,
    when,
)

from playmart.functions.times import MINUTE_MS
from playmart.operators.catalog import (
    parse_artist_names,
    get_listed_genres,
    get_track_credits,
    get_track_details,
    get_audio_features,
)
from playmart.operators.plays import filter_play_events, aggregate_track_totals
from playmart.operators.ranking import best_by, rank_descending, top_k
from playmart.operators.skew import skew_join
from playmart.schemas import BIGINT, DATE, INT, SOUND_FEATURES, STRING, Table, columns

DEFAULT_TOP_N = 5
DISTANCE_EPSILON = 1e-9
# Columns for which the yearly summary reports a distinct count and a top value.
FACETS = ("track_id", "artist", "genre", "day")

YEAR_IN_REVIEW = Table(
    "year_in_review",
    columns(
        user_id=STRING,
        listens=BIGINT,
        minutes=BIGINT,
        tracks=BIGINT,
        artists=BIGINT,
        genres=BIGINT,
        active_days=BIGINT,
        top_track_id=STRING,
        top_artist=STRING,
        top_genre=STRING,
        top_day=DATE,
        year=INT,
    ),
    partition="year",
)


def _build_facet_struct(facet: str, value: Column) -> Column:
    """Build a struct with ``facet`` set to ``value`` and all other facets null."""
    return struct(
        *((value if name == facet else lit(None)).alias(name) for name in FACETS)
    )


def compute_yearly_summaries(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute listening time, distinct counts and the top track, artist, genre and day per user and year.

    Each listen is exploded into one row each for its track, day and genre, plus one per artist, so two
    aggregations yield all four counts and top values without joining intermediate results.
    """
    details = get_track_details(catalog, "artists", "track_genre").withColumnRenamed(
        "track_genre", "genre"
    )
    details = details.withColumn("artists", parse_artist_names("artists"))
    scalar_facets = array(
        *(
            _build_facet_struct(facet, col(facet))
            for facet in ("track_id", "genre", "day")
        )
    )
    artist_facets = transform(
        coalesce("artists", array()),
        lambda artist: _build_facet_struct("artist", artist),
    )
    facet_rows = skew_join(listens, details, "track_id", "left").select(
        "user_id", "year", "listen_ms", inline(concat(scalar_facets, artist_facets))
    )
    totals = facet_rows.groupBy("user_id", "year", *FACETS).agg(
        count("*").alias("listens"), F.sum("listen_ms").alias("listen_ms")
    )
    return totals.groupBy("user_id", "year").agg(
        expr("sum(listens) FILTER (WHERE day IS NOT NULL)").alias("listens"),
        expr(f"sum(listen_ms) FILTER (WHERE day IS NOT NULL) div {MINUTE_MS}").alias(
            "minutes"
        ),
        count("track_id").alias("tracks"),
        count("artist").alias("artists"),
        count("genre").alias("genres"),
        count("day").alias("active_days"),
        *(best_by(name, "listen_ms").alias(f"top_{name}") for name in FACETS),
    )


def rank_top_tracks(
    listens: DataFrame, catalog: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` tracks by listen count per user and year."""
    order_by = [desc("listens"), desc("listen_ms"), "track_id"]
    top_tracks = top_k(
        aggregate_track_totals(listens, "year"), ["user_id", "year"], order_by, top_n
    )
    return skew_join(
        top_tracks,
        get_track_details(catalog, "track_name", "album_name"),
        "track_id",
        "left",
    ).select(
        "user_id",
        "year",
        "position",
        "track_id",
        "track_name",
        "album_name",
        "listens",
        "listen_ms",
    )


def aggregate_artist_listens(
    listens: DataFrame, catalog: DataFrame, period: str
) -> DataFrame:
    """Aggregate listens by user, track and period, attributing the full totals to each credited artist."""
    return skew_join(
        aggregate_track_totals(listens, period), get_track_credits(catalog), "track_id"
    )


def rank_top_artists(
    listens: DataFrame, catalog: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` artists by listening time per user and year, with the user's top track for each."""
    artist_totals = (
        aggregate_artist_listens(listens, catalog, "year")
        .groupBy("user_id", "year", "artist")
        .agg(
            F.sum("listens").alias("listens"),
            F.sum("listen_ms").alias("listen_ms"),
            best_by("track_id", "listen_ms").alias("top_track_id"),
        )
    )
    return top_k(
        artist_totals, ["user_id", "year"], [desc("listen_ms"), "artist"], top_n
    ).select(
        "user_id", "year", "position", "artist", "listens", "listen_ms", "top_track_id"
    )


def compute_genre_mix(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute listening time per user, year and genre, splitting each track's time evenly across its genres."""
    genres = get_listed_genres(catalog).withColumn(
        "genres", count("*").over(Window.partitionBy("track_id"))
    )
    return (
        skew_join(aggregate_track_totals(listens, "year"), genres, "track_id")
        .groupBy("user_id", "year", "genre")
        .agg(expr("sum(listen_ms / genres)").alias("listen_ms"))
        .withColumn(
            "share",
            expr("listen_ms / sum(listen_ms) OVER (PARTITION BY user_id, year)"),
        )
    )


def rank_listeners(listens: DataFrame) -> DataFrame:
    """Compute each user's exact rank and top percentage by listening time within each year."""
    totals = listens.groupBy("user_id", "year").agg(
        F.sum("listen_ms").alias("listen_ms")
    )
    return rank_descending(
        totals, ["year"], "listen_ms", "listener_rank", "listeners"
    ).selectExpr(
        "user_id",
        "year",
        "listen_ms",
        "listener_rank",
        "listeners",
        "int((100 * listener_rank + listeners - 1) div listeners) AS top_percent",
    )


def compute_streaks(events: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive days with a play event and find the longest (earliest on ties).

    Rows are deduplicated by user and day, so window partition size is bounded by the number of days.
    """
    user_days = filter_play_events(events).select("user_id", "day").distinct()
    # Gaps and islands: the date minus its row number is constant within a streak and differs between streaks.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        user_days.withColumn("anchor", streak_key)
        .groupBy("user_id", "anchor")
        .agg(count("*").cast("int").alias("days"), F.min("day").alias("first_day"))
    )
    user_stats = streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        best_by("first_day", "days").alias("longest_from"),
    )
    return user_stats.withColumn(
        "longest_to", expr("date_add(longest_from, longest_days - 1)")
    )


def compute_artist_discoveries(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total and first-time artists per user and month, and find the top new artist by listening time."""
    listens = listens.withColumn("month", trunc("day", "month"))
    is_new = col("month") == F.min("month").over(
        Window.partitionBy("user_id", "artist")
    )
    return (
        aggregate_artist_listens(listens, catalog, "month")
        .groupBy("user_id", "artist", "month")
        .agg(F.sum("listen_ms").alias("listen_ms"))
        .withColumn("new_artist", when(is_new, col("artist")))
        .groupBy("user_id", "month")
        .agg(
            count("*").alias("artists"),
            count("new_artist").alias("new_artists"),
            best_by("new_artist", "listen_ms").alias("top_new_artist"),
            expr("max(listen_ms) FILTER (WHERE new_artist IS NOT NULL)").alias(
                "top_new_ms"
            ),
        )
    )


def compute_sound_profiles(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's yearly time-weighted audio feature means and Euclidean distance from the global means."""

    def build_weighted_means(prefix: str) -> list[Column]:
        return [
            expr(f"sum({name} * listen_ms) / sum(listen_ms) AS {prefix}{name}")
            for name in SOUND_FEATURES
        ]

    enriched_totals = skew_join(
        aggregate_track_totals(listens, "year"), get_audio_features(catalog), "track_id"
    )
    user_means = enriched_totals.groupBy("user_id", "year").agg(
        F.sum("listen_ms").alias("listen_ms"), *build_weighted_means("")
    )
    # Small enough to broadcast: one row per calendar year.
    global_means = broadcast(
        user_means.groupBy("year").agg(*build_weighted_means("usual_"))
    )
    distance = sqrt(
        expr(" + ".join(f"pow({name} - usual_{name}, 2)" for name in SOUND_FEATURES))
    )
    return user_means.join(global_means, "year").select(
        *user_means.columns,
        when(distance >= DISTANCE_EPSILON, distance).otherwise(0.0).alias("distance"),
    )
