"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, source mixing, encoding.

Each stage consumes the full output of the previous one. All but the last return rows of their input with the schema
unchanged, regardless of column names. See the operators for how nulls, duplicate rows and empty tables are handled.

All stages share the executors, so Python stages configure small Arrow batches. ``run`` restores the session config.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import bpe
from playmart.llm.batches import SMALL_BATCH_CONF, use_small_batches
from playmart.llm.exact_dedup import drop_exact_duplicates
from playmart.llm.jaccard import drop_near_duplicates
from playmart.llm.mixing import apply_mix
from playmart.llm.quality import drop_low_quality
from playmart.llm.queries import (
    TRAINING_MIX,
    WORD_TOKENIZER,
    encoding_digests,
    train_quality_classifier,
    read_documents,
)
from playmart.llm.tables import settle
from playmart.llm.vocabulary import tokenizer_path
from playmart.session import session_settings
from playmart.sources.scratch import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    use_small_batches(spark)
    return drop_low_quality(docs, train_quality_classifier(spark, docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    use_small_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each row zero to three times."""
    return apply_mix(docs, TRAINING_MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to ``token_ids`` (empty for null text), with checksums of the ids and the decoded text."""
    use_small_batches(spark)
    encoded = bpe.encode(docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True)
    return encoded.select("doc_id", "token_ids", *encoding_digests())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    with session_settings(spark, SMALL_BATCH_CONF), scratch_scope():
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = settle(
                stage(spark, docs, sf_dir), outlive_scope=stage_number == len(STAGES)
            )
    return docs
