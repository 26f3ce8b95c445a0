from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.batches import SMALL_BATCH_CONF
from playmart.llm.fingerprints import fingerprint_documents
from playmart.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    tokenize_words,
)
from tests.support import to_multiset, make_df_from_columns


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: dict[int, int]) -> str:
    make_documents_df(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    make_df_from_columns(
        spark, doc_id=list(labels), quality=list(labels.values())
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    high_quality = [
        (i, generate_prose(rng, 10 + i % 7), "ab"[i % 2]) for i in range(60)
    ]
    low_quality = [(100 + i, "BUY!!! $$$ " * (20 + i), "a") for i in range(20)]
    duplicates = [
        (200, high_quality[0][1], "a"),
        (201, high_quality[1][1] + " One more.", "b"),
        high_quality[2],
        (None, high_quality[3][1], None),
    ]
    edge_cases = [(300 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = {row[0]: 1 for row in high_quality[10:]} | {
        row[0]: 0 for row in low_quality[5:]
    }
    corpus_dir = write_corpus(
        spark, tmp_path, [*high_quality, *low_quality, *duplicates, *edge_cases], labels
    )
    stage_inputs = []

    def spy_on_stage(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == queries.read_documents(spark, corpus_dir).columns
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, corpus_dir)
    regular_id_counts = (
        Counter(row.doc_id for row in rows if (row.doc_id or 0) < 300)
        for rows in stage_inputs
    )
    _, after_quality_filter, after_exact_dedup, after_near_dedup, _ = regular_id_counts
    assert after_quality_filter == Counter([*range(60), 200, 201, 2, None])
    assert after_exact_dedup == Counter([*range(1, 60), 200, 201])
    assert after_near_dedup == Counter([*range(1, 60), 200])
    word_counts = Counter(
        row.source for row in stage_inputs[-1] for _ in tokenize_words(row.text)
    )
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.1)
    assert to_multiset(encoded.select("doc_id")) == Counter(
        (row.doc_id,) for row in stage_inputs[-1]
    )
    assert encoded.filter(
        "doc_id < 300 AND size(token_ids) = 0 OR size(token_ids) != n_tokens"
    ).isEmpty()


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"), [], {1: 1})


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.exact_copies,
        queries.bpe_round_trip,
        lambda spark, corpus_dir: fingerprint_documents(
            queries.read_documents(spark, corpus_dir)
        ),
        queries.token_counts,
        queries.repeated_passages,
        queries.quality_scores,
        queries.source_mix,
        queries.license_scan,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_stages_use_small_batches_and_full_run_restores_session_conf(
    spark, empty_corpus
):
    [(conf_key, limit)] = SMALL_BATCH_CONF.items()
    docs = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with session_settings(spark, {conf_key: str(2**30)}):
        corpus_pipeline.run(spark, empty_corpus)
        assert spark.conf.get(conf_key) == str(2**30)
        corpus_pipeline.encode_texts(spark, docs, empty_corpus)
        assert max(
            row.size
            for row in docs.mapInArrow(measure_batch_sizes, "size long").collect()
        ) < 1.05 * int(limit)
