"""A document quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel over the statistics (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Each partition sums its normal equations, whose size doesn't depend on the data,
so all labelled rows are used. Isotonic regression on out-of-fold scores then maps a score to the probability of
label 1. Scores depend only on the text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, pmod, stddev_pop, xxhash64

from playmart.llm.batches import text_column
from playmart.llm.spans import (
    TextBuffer,
    to_list_array,
    distinct_per_group,
    counts_to_offsets,
)
from playmart.llm.tables import join_details, select_keyed_texts, settle
from playmart.operators.skew import prefilter_by_keys
from playmart.sources.scratch import scratch_scope

KEEP_SCORE = 0.3
FOLDS = 4
EXAMPLES_PER_TASK = 50_000
SUMS_PER_TASK = 16
# Scores are clipped to [-1, 2] and grouped into bins of this width before the isotonic fit.
SCORE_STEP = 1 / 256

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`|~{}[]",
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "echoes",
)


def compute_text_statistics(strings: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text, all 0 for an empty one. Square roots amplify small frequencies."""
    texts = TextBuffer.of(strings)
    byte_counts = [
        np.bincount(texts.data[start:end], minlength=256)
        for start, end in pairwise(texts.offsets.tolist())
    ]
    byte_freqs = (
        np.reshape(byte_counts, (-1, 256))
        / np.maximum(np.diff(texts.offsets), 1)[:, None]
    )
    starts, ends, offsets = texts.words()
    word_counts = np.diff(offsets)
    hashes = texts.hashes(starts, ends)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[offsets]) / np.maximum(word_counts, 1)

    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[offsets] = False
    return np.column_stack(
        [
            *(
                np.sqrt(byte_freqs[:, list(chars)].sum(axis=1))
                for chars in _CHARACTER_CLASSES.values()
            ),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(word_counts),
            np.log1p(mean_over_words(ends - starts)),
            np.sqrt(mean_over_words(ends - starts <= 3)),
            np.diff(distinct_per_group(hashes, offsets)[1])
            / np.maximum(word_counts, 1),
            np.sqrt(mean_over_words(repeats_previous)),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(stddevs), n_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]
    """Interpolation knots: ridge scores in ascending order and their calibrated probabilities."""

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text has label 1. A null text is scored as an empty one."""
        return text_column(
            text,
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
        )

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, *self.calibration)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 12,
    ridge: float = 0.005,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Multiple labels for an id are averaged, and null labels and ids are ignored. If all labels agree, every
    text gets that label as its score. With no labels, every text scores 0.5.

    ``bandwidth`` is the kernel bandwidth in standard deviations. The model has no intercept, so out-of-distribution
    texts tend to score low. This is intended: high-quality texts are similar, while low-quality ones vary widely.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = doc_labels.withColumn("doc_id", col("doc_id").cast("long")).filter(
        "doc_id IS NOT NULL"
    )
    texts = prefilter_by_keys(select_keyed_texts(docs), doc_labels, "doc_id")
    doc_stats = texts.select(
        "doc_id",
        text_column("text", _compute_statistics_lists, "array<double>").alias(
            "statistics"
        ),
    )
    with scratch_scope():
        examples = settle(join_details(doc_stats, doc_labels, ["doc_id"]))
        stddevs = array(
            *(stddev_pop(col("statistics")[index]) for index in range(len(STATISTICS)))
        )
        n_examples, stddevs = examples.agg(F.count("*"), stddevs).first()
        stddevs = np.array(
            [stddev if stddev and stddev > 1e-9 else 1.0 for stddev in stddevs]
        )
        features = FourierFeatures.draw(stddevs, n_features, bandwidth, seed)

        examples = examples.withColumn("fold", pmod(xxhash64("doc_id"), FOLDS))
        n_partitions = n_examples // EXAMPLES_PER_TASK + 1
        equations = _build_normal_equations(
            examples.repartition(n_partitions), n_partitions, features
        )
        total = equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(total - fold_equations, ridge)
                for fold_equations in equations
            ]
        )
        bins = _compute_calibration_bins(
            examples.repartition(n_partitions), features, out_of_fold_weights
        )
    return QualityModel(
        features, _solve_ridge(total, ridge), fit_isotonic(bins or [(0, 0.5, 1)])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_SCORE
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` and ``predicted`` label (1 if ``score >= threshold``, else 0)."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(model.score("text") >= threshold)


def fit_isotonic(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to (score, mean label, weight) bins by pooling adjacent violators. Return the knots."""
    pools: list[tuple[float, float, float, float]] = []
    for score, mean_label, weight in sorted(bins):
        min_score = score
        while pools and pools[-1][2] >= mean_label:
            min_score, _, prev_mean, prev_weight = pools.pop()
            mean_label = (mean_label * weight + prev_mean * prev_weight) / (
                weight + prev_weight
            )
            weight += prev_weight
        pools.append((min_score, score, mean_label, weight))
    table = np.array(pools)
    return table[:, :2].ravel(), np.repeat(table[:, 2], 2)


def _compute_statistics_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _compute_fourier_features(
    batch: pa.RecordBatch, features: FourierFeatures
) -> np.ndarray:
    return features(
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    )


def _build_normal_equations(
    examples: DataFrame, n_partitions: int, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold, using per-partition sums and a tree reduction."""
    shape = (FOLDS, len(features.phases), len(features.phases) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [_compute_fourier_features(batch, features), batch["label"].to_numpy()]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def sum_buffers(buffers: Iterator[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(sums).reshape(shape) for sums in buffers), np.zeros(shape)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sums": [
                    sum_buffers(
                        sums.as_py() for batch in batches for sums in batch["sums"]
                    ).tobytes()
                ]
            }
        )

    partial_sums = examples.mapInArrow(sum_partition, "sums binary")
    while n_partitions > SUMS_PER_TASK:
        n_partitions = math.ceil(n_partitions / SUMS_PER_TASK)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "sums binary"
        )
    return sum_buffers(row.sums for row in partial_sums.collect())


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _compute_calibration_bins(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list[tuple]:
    """Bin the out-of-fold scores and return (score, mean label, count) for each bin."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                _compute_fourier_features(batch, features)
                * weights[batch["fold"].to_numpy()]
            ).sum(axis=1)
            bin_ids = np.rint(np.clip(scores, -1, 2) / SCORE_STEP).astype(np.int32)
            yield pa.record_batch({"step": bin_ids, "label": batch["label"]})

    bins = (
        examples.mapInArrow(score_batches, "step int, label double")
        .groupBy("step")
        .agg(avg("label"), F.count("*"))
    )
    return [
        (bin_id * SCORE_STEP, mean_label, count)
        for bin_id, mean_label, count in bins.collect()
    ]
