"""Word shingling, with a frequency-based prefilter for documents that cannot have a near-duplicate.

Ordered by ascending frequency, a document's shingle set starts with the shingles unique to it. If these fill the
entire prefix, the document cannot match in a prefix join. This holds for most documents in a corpus, and the prefilter
finds them using a few bytes per shingle. Records are packed for the shuffle, since one row per shingle would cost
several times as much.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from playmart.llm.batches import ship_package, text_slices
from playmart.llm.spans import (
    HASH_MULTIPLIER,
    TextBuffer,
    distinct_per_group,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    mix64,
)
from playmart.llm.tables import text_or_empty
from playmart.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 2 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Per-task cache size for duplicate shingles already emitted. Eviction only causes a shingle to be emitted again.
MAX_CACHED_DUPLICATES = 50_000

_PACKED_SCHEMA = "bucket int, records binary"
# Shingles with the same bucket and tag are treated as equal. A collision can only send a document to the exact join.
# Only a document's first record stores its set size; the rest store 0, which compresses well.
_OCCURRENCE_LAYOUT = {"tag": np.uint32, "doc_id": np.int64, "size": np.int32}
_COUNT_LAYOUT = {"unshared": np.int32, "doc_id": np.int64, "size": np.int32}
_NO_OWNER = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold: a Jaccard similarity of at least ``percent`` between ``width``-word shingle sets."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the percentage must be from 1 to 100"
            )

    def prefix_length(self, size):
        """Return the prefix length guaranteed to include a shingle shared with any near-duplicate set."""
        return size - (size * self.percent + 99) // 100 + 1


def compute_shingle_sets(
    strings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, with their offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    texts = TextBuffer.of(pc.ascii_lower(strings))
    starts, ends, offsets = texts.words()
    word_counts = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded_offsets = counts_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = texts.hashes(starts, ends)
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return distinct_per_group(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        counts_to_offsets(counts),
    )


def compute_isolated_set_sizes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles`` set only if the document provably has no near-duplicate.

    ``n_shingles`` is always null for texts with no words and for null or duplicate ids.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(get_shuffle_partitions(docs), text_bytes // TEXT_BYTES_PER_BUCKET)
    occurrences = texts.mapInArrow(
        lambda batches: _partition_shingles(batches, similarity.width, num_buckets),
        _PACKED_SCHEMA,
    )
    unique_counts = occurrences.groupBy("bucket").applyInArrow(
        lambda table: _count_unique_shingles(table, num_buckets), _PACKED_SCHEMA
    )
    isolated = unique_counts.groupBy("bucket").applyInArrow(
        lambda table: _find_isolated_documents(table, similarity),
        "doc_id long, n_shingles long",
    )
    id_counts = docs.groupBy("doc_id").count()
    return id_counts.join(isolated, "doc_id", "left").selectExpr(
        "doc_id", "if(count = 1, n_shingles, NULL) AS n_shingles"
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets. Duplicates detected within a task are emitted once, with no owner."""
    cached_duplicates = np.zeros(0, np.uint64)
    for block in text_slices(batches, BLOCK_BYTES):
        shingles, offsets = compute_shingle_sets(block["text"], width)
        is_duplicate = pd.Index(
            np.concatenate([shingles, cached_duplicates])
        ).duplicated(keep=False)[: len(shingles)]
        new_duplicates = (
            pd.Index(shingles[is_duplicate])
            .difference(cached_duplicates, sort=False)
            .to_numpy()
        )
        cached_duplicates = np.concatenate([new_duplicates, cached_duplicates])[
            :MAX_CACHED_DUPLICATES
        ]

        doc_indices = offsets_to_group_ids(offsets)[~is_duplicate]
        output_hashes = np.concatenate([shingles[~is_duplicate], new_duplicates])
        has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        sizes = np.where(
            has_id[doc_indices],
            np.diff(offsets)[doc_indices] * (np.diff(doc_indices, prepend=-1) > 0),
            _NO_OWNER,
        )
        occurrences = {
            "tag": output_hashes,
            "doc_id": np.pad(
                block["doc_id"].fill_null(0).to_numpy()[doc_indices],
                (0, len(new_duplicates)),
            ),
            "size": np.pad(sizes, (0, len(new_duplicates)), constant_values=_NO_OWNER),
        }
        yield _pack(occurrences, _OCCURRENCE_LAYOUT, output_hashes, num_buckets)


def _count_unique_shingles(packed: pa.Table, num_buckets: int) -> pa.Table:
    """Count the shingles in a bucket that are unique to each document, and re-bucket the counts by ``doc_id``."""
    occurrences = _unpack(packed, _OCCURRENCE_LAYOUT)
    occurrences["unshared"] = ~occurrences["tag"].duplicated(keep=False)
    unique_counts = _aggregate_by_document(
        occurrences[occurrences["size"] != _NO_OWNER]
    )
    id_hashes = mix64(unique_counts["doc_id"].to_numpy().astype(np.uint64))
    return pa.Table.from_batches(
        [_pack(unique_counts, _COUNT_LAYOUT, id_hashes, num_buckets)]
    )


def _find_isolated_documents(
    packed: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    totals = _aggregate_by_document(_unpack(packed, _COUNT_LAYOUT))
    isolated = totals[
        (totals["size"] > 0)
        & (totals["unshared"] >= similarity.prefix_length(totals["size"]))
    ]
    return pa.table(
        {
            "doc_id": isolated["doc_id"].to_numpy(),
            "n_shingles": isolated["size"].to_numpy(),
        }
    )


def _aggregate_by_document(records: pd.DataFrame) -> pd.DataFrame:
    totals = records.groupby("doc_id", sort=False, as_index=False).agg(
        {"unshared": "sum", "size": "max"}
    )
    return totals.astype(np.int64)


def _pack(
    records: Mapping[str, ArrayLike], layout: dict, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket records by the high 32 bits of their hashes, and serialize each bucket to one row in columnar layout."""
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    fields = [
        np.asarray(records[name]).astype(dtype)[order] for name, dtype in layout.items()
    ]
    bucket_ids = bucket_ids[order].astype(np.int32)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    bounds = pairwise([*bucket_starts.tolist(), len(bucket_ids)])
    payloads = [b"".join(field[start:end] for field in fields) for start, end in bounds]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(packed: pa.Table, layout: dict) -> pd.DataFrame:
    record_dtype = np.dtype(list(layout.items()))
    payloads = packed["records"].to_pylist()
    fields = {
        name: np.concatenate(
            [
                np.frombuffer(
                    payload,
                    dtype,
                    n := len(payload) // record_dtype.itemsize,
                    n * offset,
                )
                for payload in payloads
            ]
        )
        for name, (dtype, offset) in record_dtype.fields.items()
    }
    return pd.DataFrame(fields, copy=False)
