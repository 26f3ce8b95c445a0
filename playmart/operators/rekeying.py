"""Map the surrogate keys of a legacy star schema to those of the current dimensions.

The legacy dimensions had no integrity constraints, so each is first deduplicated to one row per old key. Facts then
join two mappings with unique keys, which avoids fan-out and lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from playmart.operators.skew import skew_join


def rekey_facts(
    facts: DataFrame,
    old_users: DataFrame,
    old_tracks: DataFrame,
    dim_users: DataFrame,
    dim_tracks: DataFrame,
) -> DataFrame:
    """Assign new surrogate keys to each fact, keeping the originals as ``old_user_dim_id`` and ``old_track_dim_id``.

    ``user_status`` and ``track_status`` are 'ok', or explain why the new key is null: 'no_key' (the old key is null),
    'orphan' (it has no natural id), 'ambiguous' (it has several) or 'gone' (its id is not in the current dimension).
    """
    key_mappings = {
        "user": _build_user_key_mapping(old_users, dim_users),
        "track": _build_track_key_mapping(old_tracks, dim_tracks),
    }
    for entity, mapping in key_mappings.items():
        status = """
            CASE WHEN old_key IS NULL THEN 'no_key' WHEN is_ambiguous IS NULL THEN 'orphan'
                 WHEN is_ambiguous THEN 'ambiguous' WHEN new_key IS NULL THEN 'gone' ELSE 'ok' END"""
        facts = (
            skew_join(
                facts.withColumnRenamed(f"{entity}_dim_id", "old_key"),
                mapping,
                "old_key",
                "left",
            )
            .selectExpr(
                "*",
                f"{status} AS {entity}_status",
                f"if(is_ambiguous, NULL, new_key) AS {entity}_dim_id",
            )
            .withColumnRenamed("old_key", f"old_{entity}_dim_id")
            .drop("is_ambiguous", "new_key")
        )
    return facts


def _map_keys_to_natural_ids(
    old_dimension: DataFrame, surrogate_key: str, natural_id: str
) -> DataFrame:
    """Return the smallest natural id for each ``old_key`` that has one, and flag keys that have several."""
    grouped = old_dimension.dropna(subset=[surrogate_key, natural_id]).groupBy(
        col(surrogate_key).alias("old_key")
    )
    return grouped.agg(
        F.min(natural_id).alias(natural_id),
        (F.min(natural_id) < F.max(natural_id)).alias("is_ambiguous"),
    )


def _build_user_key_mapping(old_users: DataFrame, dim_users: DataFrame) -> DataFrame:
    current_keys = dim_users.selectExpr("user_id", "user_dim_id AS new_key")
    return skew_join(
        _map_keys_to_natural_ids(old_users, "user_dim_id", "user_id"),
        current_keys,
        "user_id",
        "left",
    ).drop("user_id")


def _build_track_key_mapping(old_tracks: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Map each old key to the track's lowest new key with a matching genre, falling back to its lowest overall."""
    # Wrap the genre in a struct to make the join null-safe.
    genre = struct("track_genre").alias("genre")
    min_key_by_genre = dim_tracks.groupBy("track_id", genre).agg(
        F.min("track_dim_id").alias("in_genre")
    )
    min_key_by_track = dim_tracks.groupBy("track_id").agg(
        F.min("track_dim_id").alias("of_all")
    )
    track_ids = skew_join(
        _map_keys_to_natural_ids(old_tracks, "track_dim_id", "track_id"),
        min_key_by_track,
        "track_id",
        "left",
    )
    old_genres = old_tracks.select(
        col("track_dim_id").alias("old_key"), genre
    ).distinct()
    return (
        skew_join(
            skew_join(old_genres, track_ids, "old_key"),
            min_key_by_genre,
            ["track_id", "genre"],
            "left",
        )
        .groupBy("old_key", "is_ambiguous")
        .agg(coalesce(F.min("in_genre"), F.min("of_all")).alias("new_key"))
    )
