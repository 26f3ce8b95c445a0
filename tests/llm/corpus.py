"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "text_hash",
    "kept",
    "score",
    "size",
    "copies",
    "count",
    "label",
    "draw",
    "threshold",
    "passes",
    "target",
    "n_shingles",
    "component_id",
    "token_ids",
    "n_tokens",
    "decoded",
    "fingerprint",
    "removed",
    "report",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Ünïcödé İstanbul ΟΔΥΣΣΕΥΣ straße é ﬁn 한국어 가",
    "你好，世界。这是一个测试！😀👍🏽 ½ ٣٤",
    "it's they'LL we've 'tis ''s !'d x'rex 'l 'r",
    "<|endoftext|>a <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "a  b   c  d　　e \u0085f \x1c\x00g\n\n h \n",
    "12345 67.89 1st",
    "x" + "a" * 3001 + " " + "-=" * 700 + " " * 300 + "ab" * 900,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, with ``CLASHING_COLUMNS`` added."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(8, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
