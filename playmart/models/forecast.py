"""Churn and skip prediction models, trained only on events before a cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from playmart.functions.dice import DEFAULT_SEED, DeterministicRandom
from playmart.operators.plays import SKIP_THRESHOLD_MS, find_listens, filter_play_events
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

CHURN_DAYS = 28
CHURN_FEATURES = (
    "ln(days_idle)",
    "ln(active_days)",
    "ln(days_known)",
    "ln(1 + recent_days)",
)
SKIP_FEATURES = ("user_odds", "track_odds")
# Pseudo-count that smooths the skip rates of users and tracks with few listens towards the global rate.
SKIP_PRIOR_LISTENS = 10
SKIP_FOLDS = 5


def fit_logistic_regression(
    examples: DataFrame, label_col: str, feature_exprs: Sequence[str]
) -> Column:
    """Fit a logistic regression on SQL feature expressions and return the predicted probability as a Column.

    Falls back to the Laplace-smoothed positive rate if either class is missing from the training data.
    """
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
    training = materialize(
        examples.select(col(label_col).cast("double").alias("label"), vector)
    )
    negatives, positives = training.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not (negatives and positives):
        return lit((positives + 1) / (negatives + positives + 2))
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(training)
    # Round to six decimals: further digits only reflect the order in which task gradients were summed.
    terms = " + ".join(
        f"{weight:.6f}D * {expr}"
        for weight, expr in zip(model.coefficients.toArray(), feature_exprs)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {terms})))")


def roc_area(
    predictions: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing."""
    scored = predictions.select(
        col(label_col).cast("double").alias("label"), probability_col
    )
    if scored.selectExpr("max(label) > min(label)").first()[0]:
        return BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, numBins=0
        ).evaluate(scored)
    return None


def predict_churn_risk(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and actual outcome for each user seen before ``cutoff``.

    A user churns if they start no tracks in the four weeks from ``cutoff``. The model is trained on a snapshot
    from four weeks earlier, whose labels are known at the cutoff.
    """
    user_days = materialize(
        filter_play_events(events).select("user_id", "day").distinct()
    )

    def build_snapshot(as_of_date: date) -> DataFrame:
        agg_exprs = (
            "min(days_ago) FILTER (WHERE days_ago > 0) AS days_idle",
            "max(days_ago) AS days_known",
            "count_if(days_ago > 0) AS active_days",
            f"count_if(days_ago BETWEEN 1 AND {CHURN_DAYS}) AS recent_days",
            f"count_if(-days_ago BETWEEN 0 AND {CHURN_DAYS - 1}) = 0 AS churned",
        )
        by_user = user_days.withColumn(
            "days_ago", datediff(lit(as_of_date), "day")
        ).groupBy("user_id")
        return by_user.agg(*map(F.expr, agg_exprs)).filter("active_days > 0")

    probability = fit_logistic_regression(
        build_snapshot(cutoff - timedelta(days=CHURN_DAYS)), "churned", CHURN_FEATURES
    )
    return build_snapshot(cutoff).select(
        "user_id", "days_idle", "churned", probability.alias("churn_probability")
    )


def predict_skip_risk(
    events: DataFrame, cutoff: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the skip probability at start time and the actual outcome for each listen on or after ``cutoff``.

    The features are historical skip rates per user and per track. Training rows use out-of-fold target
    encoding to prevent label leakage.
    """
    fold = DeterministicRandom(seed, "user_id", "track_id", "start_ts").between(
        "fold", 0, SKIP_FOLDS - 1
    )
    listens = materialize(
        find_listens(events).select(
            "user_id",
            "track_id",
            "start_ts",
            (col("listen_ms") < SKIP_THRESHOLD_MS).alias("skipped"),
            # Listens on or after the cutoff get an extra fold, so their features use all training folds.
            when(col("day") < cutoff, fold)
            .otherwise(SKIP_FOLDS)
            .cast("int")
            .alias("fold"),
        )
    )
    is_train = col("fold") < SKIP_FOLDS
    base_rate = (
        listens.filter(is_train)
        .selectExpr("(count_if(skipped) + 1) / (count(*) + 2)")
        .first()[0]
    )

    def build_log_odds_expr(held_out_fold: int) -> str:
        skips = f"count_if(fold != {held_out_fold} AND skipped) + {SKIP_PRIOR_LISTENS * base_rate}D"
        non_skips = f"count_if(fold != {held_out_fold} AND NOT skipped) + {SKIP_PRIOR_LISTENS * (1 - base_rate)}D"
        return f"ln(({skips}) / ({non_skips}) / {base_rate / (1 - base_rate)}D)"

    log_odds_by_fold = F.expr(
        f"array({', '.join(map(build_log_odds_expr, range(SKIP_FOLDS + 1)))})"
    )
    features = listens
    for key, name in (("user_id", "user_odds"), ("track_id", "track_odds")):
        encodings = materialize(
            listens.filter(is_train).groupBy(key).agg(log_odds_by_fold.alias(name))
        )
        features = skew_join(features, encodings, key, "left").withColumn(
            name, F.expr(f"coalesce({name}[fold], 0)")
        )
    probability = fit_logistic_regression(
        features.filter(is_train), "skipped", SKIP_FEATURES
    )
    return features.filter(~is_train).select(
        "user_id",
        "track_id",
        "start_ts",
        "skipped",
        probability.alias("skip_probability"),
    )
