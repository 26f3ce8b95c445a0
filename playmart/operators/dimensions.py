"""Build the track, user and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofmonth,
    dayofweek,
    lit,
    month,
    sort_array,
    struct,
    weekofyear,
    when,
    year,
)

from playmart.functions.dice import DEFAULT_SEED, DeterministicRandom
from playmart.functions.times import date_key, date_literal
from playmart.operators.catalog import split_names
from playmart.operators.ranking import number_rows
from playmart.operators.skew import skew_join
from playmart.schemas import DIM_TRACKS, DIM_USERS, PROFILE_RENAMES, STRING_ARRAY

# Default range of the date dimension, inclusive.
CALENDAR_START_DATE = date(2018, 1, 1)
CALENDAR_END_DATE = date(2028, 1, 1)

# Probability that a listing is sampled into the track pool shared by all users.
POOL_FRACTION = 0.0005

REFRESHED_COLUMNS = ("track_name", "artists", "album_name", "duration_ms")


def build_track_dimension(catalog: DataFrame) -> DataFrame:
    """Build one row per listing, keyed by row index + 1. Durations that overflow an int become null."""
    return catalog.withColumns(
        {
            "track_dim_id": col("row_index").cast("long") + 1,
            "artists": split_names("artists"),
            "duration_ms": col("duration_ms").try_cast("int"),
        }
    ).select(*DIM_TRACKS.schema.names)


def get_max_surrogate_key(dimension: DataFrame, key_col: str) -> int:
    """Return the highest surrogate key, or 0 if the dimension is empty."""
    return dimension.agg(F.max(key_col)).first()[0] or 0


def merge_track_records(dim_tracks: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert one record per track into the track dimension, labeling each row with the ``action`` applied.

    A record's non-null values overwrite those of all the track's listings. New tracks get the next surrogate
    keys, ordered by track id. Existing keys never change, so loaded facts stay valid.
    """
    incoming = records.select("track_id", struct(*REFRESHED_COLUMNS).alias("record"))
    merged_cols = {name: coalesce(f"record.{name}", name) for name in REFRESHED_COLUMNS}
    is_unchanged = struct(
        *(value.alias(name) for name, value in merged_cols.items())
    ) == struct(*merged_cols)
    existing_tracks = (
        skew_join(dim_tracks, incoming, "track_id", "left")
        .withColumns(
            {
                **merged_cols,
                "action": when(is_unchanged, "unchanged").otherwise("updated"),
            }
        )
        .select(*DIM_TRACKS.schema.names, "action")
    )
    new_tracks = records.select("track_id", *REFRESHED_COLUMNS).join(
        dim_tracks.select("track_id").distinct(), "track_id", "left_anti"
    )
    inserts = number_rows(
        new_tracks,
        ["track_id"],
        "track_dim_id",
        after=get_max_surrogate_key(dim_tracks, "track_dim_id"),
    )
    return existing_tracks.unionByName(
        inserts.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def assign_user_keys(profiles: DataFrame) -> DataFrame:
    """Add a consecutive ``user_dim_id`` starting at 1, ordered by ``name`` and then ``user_id``."""
    return number_rows(profiles, ["name", "user_id"], "user_dim_id")


def track_pool(
    dim_tracks: DataFrame, fraction: float = POOL_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a single row whose ``track_ids`` array is a deterministic, possibly empty, sample of the listings.

    Only the sampled ids are collected: about 50,000 per 100 million listings at the default fraction.
    """
    sampled = dim_tracks.filter(
        DeterministicRandom(seed, "track_dim_id").chance("track pool", fraction)
    )
    return sampled.agg(sort_array(collect_list("track_id")).alias("track_ids"))


def with_track_pool(users: DataFrame, pool: DataFrame | None) -> DataFrame:
    """Add the same ``track_ids`` to every user via a scalar subquery, or an empty array if ``pool`` is None."""
    return users.withColumn(
        "track_ids", array().cast(STRING_ARRAY) if pool is None else pool.scalar()
    )


def build_user_dimension(profiles: DataFrame, pool: DataFrame | None) -> DataFrame:
    """Build one row per profile, with a surrogate key and the track pool used to generate synthetic listens."""
    users = assign_user_keys(profiles).withColumnsRenamed(PROFILE_RENAMES)
    return with_track_pool(users, pool).select(*DIM_USERS.schema.names)


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate one ``full_date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the calendar can't start on {start_date}, after its end on {end_date}"
        )
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias("full_date")
    )


def with_calendar_fields(dates: DataFrame) -> DataFrame:
    """Derive the date key, date parts, ISO week and day of week (1 is Sunday) from ``full_date``."""
    return dates.select(
        date_key("full_date").alias("date_dim_id"),
        "full_date",
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        dayofmonth("full_date").alias("day"),
        weekofyear("full_date").alias("week_of_year"),
        dayofweek("full_date").alias("day_of_week"),
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the date dimension for an inclusive date range."""
    return with_calendar_fields(generate_date_range(spark, start_date, end_date))
