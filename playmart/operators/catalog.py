"""Transformations of the catalog export, which has one listing per track and genre and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    collect_set,
    count,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from playmart.operators.ranking import number_rows
from playmart.schemas import SOUND_FEATURES

NAME_SEPARATOR = ";"


def split_names(artists: Column | str) -> Column:
    """Split a delimited artist string, preserving whitespace and empty entries."""
    return split(artists, NAME_SEPARATOR)


def parse_artist_names(artists: Column | str) -> Column:
    """Parse a delimited artist string into distinct, trimmed, non-empty names in their original order."""
    return array_distinct(
        array_remove(transform(split_names(artists), lambda name: trim(name)), "")
    )


def get_track_details(catalog: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the catalog to one row per track, taking the given columns from its first listing."""
    first_listing = min_by(struct(*columns), "row_index")
    return (
        catalog.groupBy("track_id")
        .agg(first_listing.alias("first"))
        .select("track_id", "first.*")
    )


def get_primary_genres(catalog: DataFrame) -> DataFrame:
    """Return the ``genre`` of each track's first listing, dropping tracks where it is null."""
    details = get_track_details(catalog, "track_genre").withColumnRenamed(
        "track_genre", "genre"
    )
    return details.filter("genre IS NOT NULL")


def get_listed_genres(catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of track and non-null ``genre`` across all listings."""
    return (
        catalog.filter("track_genre IS NOT NULL")
        .selectExpr("track_id", "track_genre AS genre")
        .distinct()
    )


def get_track_credits(catalog: DataFrame) -> DataFrame:
    """Return one row per track and artist, with the artist's 1-based ``credit_position``."""
    names = posexplode(parse_artist_names("artists")).alias("index", "artist")
    credits = get_track_details(catalog, "artists").select("track_id", names)
    return credits.selectExpr("track_id", "artist", "index + 1 AS credit_position")


def get_audio_features(catalog: DataFrame) -> DataFrame:
    """Return the audio features of tracks whose six features are all between 0 and 1."""
    is_valid = " AND ".join(f"{feature} BETWEEN 0 AND 1" for feature in SOUND_FEATURES)
    return get_track_details(catalog, *SOUND_FEATURES).filter(is_valid)


def aggregate_listings(catalog: DataFrame) -> DataFrame:
    """Return one row per track with its listing count, its genres and a flag for conflicting details."""
    details = struct("track_name", "artists", "album_name", "duration_ms")
    tracks = catalog.groupBy("track_id").agg(
        (F.min("row_index") + 1).alias("track_dim_id"),
        min_by(details, "row_index").alias("first"),
        count("*").alias("listings"),
        sort_array(collect_set("track_genre")).alias("genres"),
        (F.min(details) != F.max(details)).alias("conflicting"),
    )
    return tracks.select(
        "track_id",
        "track_dim_id",
        "first.track_name",
        "first.album_name",
        "first.duration_ms",
        "listings",
        when(size("genres") > 0, array_join("genres", NAME_SEPARATOR)).alias("genres"),
        "conflicting",
    )


def build_artist_dimension(credits: DataFrame) -> DataFrame:
    """Build the artist dimension with track counts and 1-based surrogate keys assigned in name order."""
    artists = credits.groupBy("artist").agg(count("*").alias("artist_tracks"))
    return number_rows(artists, ["artist"], "artist_dim_id")
