from __future__ import annotations

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import quality, queries
from playmart.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples


def make_labels_df(spark, rows: list[tuple]):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == true_label
                    for doc_id, true_label in held_out.items()
                    if true_label == label
                ]
            )
            >= 0.9
        )
    assert (
        np.mean(
            [
                (predictions[doc_id].score - label) ** 2
                for doc_id, label in held_out.items()
            ]
        )
        < 0.02
    )

    # Deliberately flip the held-out labels; the scores must not change.
    flipped = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    refit_scores = dict(
        collect_tuples(
            queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
        )
    )
    assert refit_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in predictions.items()}, abs=1e-6
    )


def test_distributed_fit_matches_direct_ridge_solution_and_scores_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 15)
    monkeypatch.setattr(quality, "SUMS_PER_TASK", 2)
    rng = random.Random(1)
    texts = [
        (
            generate_prose(rng, 3 + doc_id % 9)
            if doc_id % 2
            else "BUY!!! $$$ " * (5 + doc_id)
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    docs = make_documents_df(
        spark,
        [
            *enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(rng, 30) * 600]),
            (None, texts[1]),
            (70, "a"),
        ],
    )
    model = fit_quality_model(
        docs,
        make_labels_df(spark, [*labels, *labels[:9], (None, 1), (3, None), (999, 0)]),
        ridge=0.1,
    )

    features = model.features(quality.compute_text_statistics(pa.array(texts)))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ (np.arange(60) % 2),
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scored = score_quality(docs, model).collect()
    assert len(scored) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert sorted(
        row.doc_id for row in filtered.filter("doc_id < 60").collect()
    ) == list(range(1, 60, 2))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 1), ([(1, 0)], 0), ([(1, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = make_documents_df(spark, [(1, "Some text."), (2, None), (3, "MORE!!")])
    model = fit_quality_model(docs, make_labels_df(spark, labels))
    assert {row.score for row in score_quality(docs, model).collect()} == {score}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3)) * [1, 5, 0.1]
    scales = np.array([1, 5, 0.1])
    features = FourierFeatures.draw(scales, 20_000, 2.0, 0)(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots = fit_isotonic([(3, 0.2, 3), (1, 0.0, 1), (2, 0.6, 1), (4, 1.0, 2)])
    assert np.interp([0, 1, 2, 3, 3.5, 9], *knots) == pytest.approx(
        [0, 0, 0.3, 0.3, 0.65, 1]
    )
