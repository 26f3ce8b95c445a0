from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from playmart.llm.fingerprints import (
    BLOCK_BYTES,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    parse_phrases,
)
from playmart.llm.spans import TextBuffer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import make_df_from_columns, collect_tuples


def phrases_of(text: str) -> list[bytes]:
    phrases, data = [], text.encode()
    for start in range(0, len(data), BLOCK_BYTES):
        seen, phrase = set(), b""
        for byte in data[start : start + BLOCK_BYTES]:
            phrase += bytes([byte])
            if phrase not in seen:
                seen.add(phrase)
                phrases.append(phrase)
                phrase = b""
        phrases += [phrase] * bool(phrase)
    return phrases


def test_parse_phrases_matches_reference_lz78_parser():
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(0x800)) for _ in range(30_000))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(rng, 600),
        noise,
        "\0" * 500,
        "q" * BLOCK_BYTES,
    ]
    texts += [noise[:size] for size in range(99)]
    buffer = TextBuffer.of(pa.array(texts))
    starts, ends, offsets = parse_phrases(buffer)
    phrases = [buffer.data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert [phrases[start:end] for start, end in pairwise(offsets)] == list(
        map(phrases_of, texts)
    )


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    rng = random.Random(2)
    text = generate_prose(rng, 60)
    others = [
        text,
        text[:-20],
        text[: len(text) // 2] + generate_prose(rng, 30),
        generate_prose(rng, 60),
        "1234567890" * 99,
        "",
    ]
    pairs = make_df_from_columns(spark, a=[text] * len(others), b=others).withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    estimates = [
        row[0] for row in pairs.select(estimate_similarity("a", "b")).collect()
    ]
    base_phrases = set(phrases_of(text))
    exact = [
        len(base_phrases & set(phrases_of(other)))
        / len(base_phrases | set(phrases_of(other)))
        for other in others
    ]
    assert estimates == pytest.approx(exact, abs=0.13)
    assert estimates == sorted(estimates, reverse=True) and (
        estimates[0],
        estimates[-1],
    ) == (1, 0)


def test_similarity_is_one_for_empty_texts_and_null_for_null_fingerprint(spark):
    pair = make_documents_df(spark, [(1, None)]).select(
        fingerprint("text").alias("a"), fingerprint(lit("")).alias("b")
    )
    assert collect_tuples(
        pair.select(
            estimate_similarity("a", "b"),
            estimate_similarity("a", lit(None).cast("binary")),
        )
    ) == [(1.0, None)]


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_prose(random.Random(3), 30)[:2048] * 1000
    texts = [
        *EDGE_CASE_TEXTS[1:],
        long_text,
        long_text + generate_prose(random.Random(4), 200),
    ]
    rows = [*enumerate(texts), *enumerate(texts), (0, None)]
    actual = collect_tuples(
        fingerprint_documents(make_documents_df(spark, rows)).selectExpr(
            "doc_id", "hex(fingerprint)"
        )
    )
    assert len(actual) == len(rows)
    assert (
        len(set(actual))
        == len({fingerprint_hex for _, fingerprint_hex in actual})
        == len(texts)
    )
