"""Entry points that run the corpus operators on a directory of tables, with equivalent SQL where possible.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``conversations``
(conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, sha2, size

from playmart.llm import bpe
from playmart.llm.chat import render_perspectives
from playmart.llm.exact_dedup import find_exact_duplicates
from playmart.llm.jaccard import find_near_duplicate_groups
from playmart.llm.licenses import scan_licenses
from playmart.llm.mixing import MixConfig, plan_mix, round_robin_weights
from playmart.llm.quality import QualityModel, fit_quality_model, score_quality
from playmart.llm.repeated_passages import remove_repeated_passages
from playmart.llm.token_counts import count_tokens
from playmart.llm.vocabulary import tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = MixConfig(round_robin_weights(5, 2, 1), max_passes=3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the classifier on all labelled documents outside the holdout set."""
    return fit_quality_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard index of 0.75 or more."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and compute checksums of both results."""
    encoded = bpe.encode(
        read_documents(spark, data_dir),
        tokenizer_path(WORD_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select("doc_id", *encoding_digests())


def encoding_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 checksums of ``token_ids`` and the ``decoded`` text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, and flag those with more than 512."""
    return count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER), limit=512
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with its loss mask."""
    return render_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, and flag those held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_classifier(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    planned = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence names (the base matches) and notices. The score is the maximum coverage."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "names", expr("filter(findings, finding -> finding.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.coverage), 0D) AS score",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle
    FROM placed
    WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""
