"""Encoding, decoding and counting must agree with the ``tokenizers`` library on any text."""

from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from playmart.llm import bpe, queries, token_counts
from playmart.llm.token_counts import CountingTransducer, compose_maps, count_tokens
from playmart.llm.vocabulary import (
    CHAR_TO_BYTE,
    Vocabulary,
    load_vocabulary,
    tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import to_multiset, collect_tuples

NAMES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [
    *"'stdmlrev  \n\t1.!aAΣ",
    "'re",
    "'ll",
    " ",
    "　",
    "́",
    "é",
    "中",
    "٣",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.text()
    ),
    min_size=1,
)


@cache
def tools(name: str) -> tuple[Tokenizer, bpe.Codec, CountingTransducer]:
    vocabulary = load_vocabulary(tokenizer_path(name))
    return (
        Tokenizer.from_file(tokenizer_path(name)),
        bpe.Codec(vocabulary),
        CountingTransducer(vocabulary),
    )


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def load_tokenizer_json(name: str) -> dict:
    return json.loads(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", NAMES)
@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
@example(EDGE_CASE_TEXTS[1:])
@example(["a ", "b'", "s", " ", "'r", "e", "\n", "\n'd"])
def test_encode_decode_and_count_match_reference_tokenizer(name, texts):
    tokenizer, codec, transducer = tools(name)
    expected = encode_with_reference(tokenizer, texts)
    actual = codec.encode(pa.array(texts))
    assert actual.to_pylist() == expected
    assert codec.decode(actual).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )
    assert transducer.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("seed", range(5))
def test_encode_and_count_match_reference_with_random_merges(seed):
    # Synthetic vocabulary with ties, overlapping merges and unreachable tokens.
    rng = random.Random(seed)
    ids = {char: byte for char, byte in CHAR_TO_BYTE.items()}
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if (token := "".join(pair)) not in ids and len(token) < 7:
            ids[token] = len(ids)
            tokens.append(token)
            merges.append(pair)
    definition = load_tokenizer_json(queries.BYTE_TOKENIZER) | {"added_tokens": []}
    definition["model"] |= {"vocab": ids, "merges": merges}
    texts = [
        *map("".join, product("ab", repeat=9)),
        *("".join(rng.choices("ab", k=700)) for _ in range(5)),
    ]
    expected = encode_with_reference(Tokenizer.from_str(json.dumps(definition)), texts)
    vocabulary = Vocabulary(definition)
    assert bpe.Codec(vocabulary).encode(pa.array(texts)).to_pylist() == expected
    assert CountingTransducer(vocabulary).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def test_counts_are_correct_after_state_misprediction_and_cache_eviction(monkeypatch):
    small_limits = {
        "CHUNK_SYMBOLS": 5,
        "LOOK_BACK_SYMBOLS": 1,
        "CHUNKS_SIDE_BY_SIDE": 40,
        "CACHED_STATES": 90,
    }
    for name, value in small_limits.items():
        monkeypatch.setattr(token_counts, name, value)
    tokenizer, codec, _ = tools(queries.BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS[1:], generate_prose(random.Random(1), 30)]
    actual = CountingTransducer(codec.vocabulary).count(pa.array(texts))
    assert actual.tolist() == list(map(len, encode_with_reference(tokenizer, texts)))


def test_compose_maps_sums_counts_from_each_entry_to_end_of_text():
    assert compose_maps(
        np.array([4, 2, -1, -1, 2]), np.array([1, 10, 100, 7, 20])
    ).tolist() == [121, 110, 100, 7, 120]


def test_byte_level_round_trip_is_lossless(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 30) * 2500]),
        (3, "a"),
        (None, "no id"),
    ]
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(make_documents_df(spark, rows), path), path)
    assert to_multiset(decoded.select("doc_id", "decoded")) == to_multiset(
        make_documents_df(spark, rows).selectExpr("doc_id", "nvl(text, '')")
    )


def test_decode_handles_unknown_ids_and_truncated_utf8(spark):
    tokenizer = tools(queries.BYTE_TOKENIZER)[0]
    partial_char_ids = encode_with_reference(tokenizer, ["😀"])[0][:1]
    ids = spark.createDataFrame(
        pa.table({"token_ids": [None, [], [64, None, -1, 10**6, 65], partial_char_ids]})
    )
    decoded = bpe.decode(ids, tokenizer_path(queries.BYTE_TOKENIZER))
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        "ab",
        tokenizer.decode(partial_char_ids),
    ]


def test_count_tokens_handles_edge_cases_and_flags_texts_over_limit(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 512,
        " a" * 513,
        generate_prose(random.Random(3), 30) * 600,
    ]
    expected_ids = encode_with_reference(tools(queries.BYTE_TOKENIZER)[0], texts)
    result = count_tokens(
        make_documents_df(spark, [(None, text) for text in texts]),
        tokenizer_path(queries.BYTE_TOKENIZER),
    )
    expected_rows = [
        (None, len((text or "").encode()), len(ids), len(ids) > 512)
        for text, ids in zip(texts, expected_ids)
    ]
    assert sorted(collect_tuples(result)) == sorted(expected_rows)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    expected = encode_with_reference(tools(queries.BYTE_TOKENIZER)[0], ["a�b"])[0]
    assert (
        bpe.encode(docs, tokenizer_path(queries.BYTE_TOKENIZER)).first().token_ids
        == expected
    )


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(
            load_tokenizer_json(queries.BYTE_TOKENIZER)
            | {"normalizer": {"type": "NFKC"}}
        )


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = tools(queries.WORD_TOKENIZER)[0]
    texts = list(sample_texts.values())
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(sample_texts, encode_with_reference(tokenizer, texts))
    ]
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, sample_dir))) == sorted(
        expected
    )
    expected_counts = dict(
        zip(
            sample_texts,
            map(len, encode_with_reference(tools(queries.BYTE_TOKENIZER)[0], texts)),
        )
    )
    assert (
        dict(
            collect_tuples(
                queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
            )
        )
        == expected_counts
    )
