"""Machine learning queries. Models that predict future behaviour train only on events before the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models.recommend import build_genre_mixes
from playmart.plans import publish
from playmart.queries.trial import CUTOFF, create_scratch_warehouse
from playmart.sources.inputs import read_catalog, read_events


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ten recommended unplayed tracks per listener, and report hits against a baseline."""
    return publish.publish_recommendations(
        create_scratch_warehouse(spark), read_events(spark, data_dir), CUTOFF
    )


def personal_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build up to three ordered playlists per listener, combining favourites with recommended new tracks."""
    return build_genre_mixes(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener to one of eight taste segments, and write the segment centroids and sizes."""
    return publish.publish_segments(
        create_scratch_warehouse(spark),
        read_events(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write low-dimensional track embeddings trained only on listening data, and read them back."""
    return publish.publish_embeddings(
        create_scratch_warehouse(spark),
        read_events(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def classify_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's genre from its audio features, to impute missing genres and flag suspect labels."""
    return publish.publish_genre_predictions(
        create_scratch_warehouse(spark), read_catalog(spark, data_dir)
    )


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's probability of churn, defined as no plays in the four weeks from the cutoff."""
    return publish.publish_churn_risk(
        create_scratch_warehouse(spark), read_events(spark, data_dir), CUTOFF
    )


def predict_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the skip probability of each listen on or after the cutoff."""
    return publish.publish_skip_risk(
        create_scratch_warehouse(spark), read_events(spark, data_dir), CUTOFF
    )
