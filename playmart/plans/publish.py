"""Jobs that compute reports or train models and write the results to the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from playmart.functions.times import utc_midnight
from playmart.models.forecast import predict_churn_risk, roc_area, predict_skip_risk
from playmart.models.recommend import RECOMMENDATIONS, NeighbourModel, count_hits
from playmart.models.sound import evaluate_genre_accuracy, predict_genres
from playmart.models.taste import SEGMENT_CENTRES, embed_tracks, segment_listeners
from playmart.operators.catalog import get_primary_genres
from playmart.operators.dimensions import build_date_dimension
from playmart.operators.plays import find_listens
from playmart.reports import audience, listeners, music
from playmart.reports.sketches import (
    ARTIST_AUDIENCES,
    build_daily_audience_sketches,
    estimate_period_audiences,
)
from playmart.schemas import BIGINT, DOUBLE, STRING, Table, columns
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRACK_EMBEDDINGS = Table(
    "track_embeddings",
    columns(
        track_id=STRING, listeners=BIGINT, genre=STRING, embedding=ArrayType(DOUBLE)
    ),
)
MODEL_METRICS = Table(
    "model_metrics",
    columns(metric=STRING, value=DOUBLE, model=STRING),
    partition="model",
)


def report_metrics(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and overwrite its partition in ``model_metrics``."""
    log.info("%s: %s", model_name, dict(metrics))
    metrics_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(model_name).alias("model"),
        *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )
    warehouse.replace_partitions(
        MODEL_METRICS, metrics_df.unpivot("model", list(metrics), "metric", "value")
    )


def _write_and_read_table(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    table = Table(table_name, df.schema.toNullable())
    warehouse.replace(table, df)
    return warehouse.read(table)


@scratch_scope()
def publish_listening_reports(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> None:
    """Pair events into listens once, then write each listening-time report to its own table."""
    listens = materialize(find_listens(events))
    publish_year_in_review(warehouse, listens, catalog)
    reports = {
        "user_top_tracks": listeners.rank_top_tracks(listens, catalog),
        "user_top_artists": listeners.rank_top_artists(listens, catalog),
        "user_genre_mix": listeners.compute_genre_mix(listens, catalog),
        "user_sound_profile": listeners.compute_sound_profiles(listens, catalog),
        "listener_percentiles": listeners.rank_listeners(listens),
        "monthly_discoveries": listeners.compute_artist_discoveries(listens, catalog),
        "artist_year_summary": music.compute_artist_summaries(listens, catalog),
        "artist_top_fans": music.find_top_fans(listens, catalog),
        "genre_calendar_rollup": music.compute_genre_rollup(
            listens, catalog, build_date_dimension(warehouse.spark)
        ),
        "audience_demographics": music.compute_genre_demographics(
            listens, catalog, profiles
        ),
        "track_completion": music.compute_completion_rates(listens, catalog),
        "listening_clock": audience.aggregate_by_weekday_hour(listens),
        "peak_concurrency": audience.compute_daily_concurrency(listens),
    }
    for table_name, report_df in reports.items():
        _write_and_read_table(warehouse, table_name, report_df)


def publish_year_in_review(
    warehouse: Warehouse, listens: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite the summaries for the years in ``listens`` and return all stored summaries."""
    summaries = listeners.compute_yearly_summaries(listens, catalog)
    warehouse.replace_partitions(listeners.YEAR_IN_REVIEW, summaries)
    return warehouse.read(listeners.YEAR_IN_REVIEW).select(*summaries.columns)


@scratch_scope()
def publish_artist_audiences(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite the daily sketches for the months in ``events`` and estimate audiences from all stored sketches."""
    warehouse.replace_partitions(
        ARTIST_AUDIENCES, build_daily_audience_sketches(events, catalog)
    )
    return estimate_period_audiences(warehouse.read(ARTIST_AUDIENCES))


@scratch_scope()
def publish_recommendations(
    warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Write recommendations from events before ``cutoff`` and report holdout hits against a popularity baseline."""
    is_before_cutoff = col("event_ts") < utc_midnight(cutoff)
    model = NeighbourModel.fit(events.filter(is_before_cutoff))
    warehouse.replace(RECOMMENDATIONS, model.recommend())
    recommendations = warehouse.read(RECOMMENDATIONS)
    holdout = events.filter(~is_before_cutoff)
    hits = {
        "hits": count_hits(recommendations, holdout),
        "baseline_hits": count_hits(model.most_popular(), holdout),
    }
    report_metrics(warehouse, "recommendations", hits)
    return recommendations


@scratch_scope()
def publish_segments(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Write each segment's centroid and size, and each user's segment assignment."""
    assignments, centroids = segment_listeners(events, catalog)
    warehouse.replace(SEGMENT_CENTRES, centroids)
    return _write_and_read_table(warehouse, "listener_segments", assignments)


@scratch_scope()
def publish_embeddings(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Write the track embeddings. Genre is joined after training, for evaluation only."""
    warehouse.replace(
        TRACK_EMBEDDINGS,
        embed_tracks(events).join(get_primary_genres(catalog), "track_id", "left"),
    )
    return warehouse.read(TRACK_EMBEDDINGS)


@scratch_scope()
def publish_genre_predictions(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Write each track's predicted genre and report accuracy on the holdout set."""
    predictions = _write_and_read_table(
        warehouse, "genre_predictions", predict_genres(catalog)
    )
    report_metrics(warehouse, "genres", evaluate_genre_accuracy(predictions))
    return predictions


@scratch_scope()
def publish_churn_risk(
    warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Write each user's churn probability and report the ROC AUC."""
    predictions = _write_and_read_table(
        warehouse, "churn_risk", predict_churn_risk(events, cutoff)
    )
    report_metrics(
        warehouse,
        "churn",
        {"roc_area": roc_area(predictions, "churned", "churn_probability")},
    )
    return predictions


@scratch_scope()
def publish_skip_risk(
    warehouse: Warehouse, events: DataFrame, cutoff: date
) -> DataFrame:
    """Write the skip probability of each listen on or after ``cutoff`` and report the ROC AUC."""
    predictions = _write_and_read_table(
        warehouse, "skip_risk", predict_skip_risk(events, cutoff)
    )
    report_metrics(
        warehouse,
        "skips",
        {"roc_area": roc_area(predictions, "skipped", "skip_probability")},
    )
    return predictions
