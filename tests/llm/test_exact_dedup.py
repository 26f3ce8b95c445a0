from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, transform, xxhash64

from playmart.llm import queries
from playmart.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    find_chunk_boundaries,
    build_chunk_manifests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from playmart.llm.spans import TextBuffer
from playmart.llm.tables import settle
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    generate_prose,
)
from tests.support import assert_matches_sql, to_multiset, sum_plan_metric

LONG_TEXT = generate_prose(random.Random(1), 20_000)
LONG_TEXTS = [
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT[:-1] + "!",
    LONG_TEXT[:700_000] + "#" + LONG_TEXT[700_001:],
]
TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], *LONG_TEXTS, "É", "é"]
ROWS = [
    *enumerate(TEXTS),
    (50, "twice"),
    (50, "twice"),
    (50, "TWICE"),
    (50, "other"),
    (None, "a"),
    (None, "no id"),
]


@pytest.mark.parametrize(
    "chunk_hash",
    [xxhash64, lambda chunk: length(chunk) % 2],
    ids=["strong", "colliding"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunk_hash):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    expected = Counter()
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    assert (
        to_multiset(
            find_exact_duplicates(make_documents_df(spark, ROWS), chunk_hash).drop(
                "text_hash"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, -1], ids=["broadcast", "shuffled"]
)
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("playmart.llm.tables.MAX_BROADCAST_ROWS", broadcast_rows)
    expected = [(2, "COPY"), (3, "twice"), (3, "other"), (5, None), (None, "no id")]
    docs = make_documents_df(
        spark, [*expected, (1, "copy"), (None, "copy"), (3, "twice"), (4, "")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(expected)


def test_chunk_sizes_are_bounded_and_insertion_changes_only_adjacent_chunks():
    texts = TextBuffer.of(
        pa.array(
            [LONG_TEXT[:90_000], "", "inserted " + LONG_TEXT[:90_000], "z" * 50_000]
        )
    )
    boundaries, offsets = find_chunk_boundaries(texts)
    assert boundaries[offsets].tolist() == texts.offsets.tolist()
    assert (
        MIN_CHUNK_BYTES <= np.diff(boundaries).min()
        and np.diff(boundaries).max() < MAX_CHUNK_BYTES + MIN_CHUNK_BYTES
    )
    chunks = texts.cut_at(boundaries).to_pylist()
    assert (
        offsets[1] > 50
        and len(set(chunks[: offsets[1]]) - set(chunks[offsets[2] :])) <= 2
    )


def test_python_workers_do_not_return_full_texts(spark, monkeypatch):
    bytes_received = []

    def settle_spy(df, **options):
        bytes_received.append(sum_plan_metric(df, "pythonDataReceived"))
        return settle(df, **options)

    monkeypatch.setattr("playmart.llm.exact_dedup.settle", settle_spy)
    result = find_exact_duplicates(make_documents_df(spark, [*enumerate(LONG_TEXTS)]))
    assert result.count() == len(LONG_TEXTS)
    assert 0 < sum(bytes_received) < sum(map(len, LONG_TEXTS)) / 10


def test_python_and_spark_agree_on_chunks_that_split_multibyte_characters(spark):
    # Synthetic text of random characters that take one to four bytes in UTF-8.
    text = "".join(random.Random(2).choices("aZÉéİΣ語😀", k=20_000))
    rows = [(1, text), (2, ascii_lower(text)), (3, text.lower()), (4, ""), (5, None)]
    docs = make_documents_df(spark, rows)
    raw_chunks = build_chunk_manifests(docs, lambda chunk: chunk)
    assert {row.doc_id: b"".join(row.recipe) for row in raw_chunks.collect()} == {
        doc_id: ascii_lower(text).encode() for doc_id, text in rows
    }
    hashed_chunks = raw_chunks.select(
        "doc_id", transform("recipe", lambda chunk: xxhash64(chunk))
    )
    assert dict(
        build_chunk_manifests(docs).select("doc_id", "recipe").collect()
    ) == dict(hashed_chunks.collect())


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir), queries.EXACT_COPIES_SQL, sample_dir
    )
