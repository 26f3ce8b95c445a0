"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a manifest (the ``recipe`` column): the ordered
list of its chunk IDs, about 1% of the text's size. Texts are equal if and only if their manifests are, so only
manifests are grouped and joined. A chunk ID is a hash that has been checked for collisions: only chunks that share
a hash are shuffled, once, and compared byte for byte.

Python workers return only chunk metadata, and Spark extracts the chunks. A worker that returned the texts while
still receiving input would fill its socket buffers in both directions, which can deadlock the task.

Texts are considered equal if they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
import string
from bisect import bisect_left
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    decode,
    encode,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    xxhash64,
)

from playmart.llm.batches import text_column
from playmart.llm.spans import (
    HASH_MULTIPLIER,
    TextBuffer,
    to_list_array,
    offsets_to_group_ids,
)
from playmart.llm.tables import (
    ROW_KEY,
    filter_by_keys,
    apply_keep_flags,
    join_details,
    select_keyed_texts,
    settle,
)
from playmart.sources.scratch import scratch_scope

MIN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 8192
# Average distance in bytes between candidate chunk boundaries.
CUT_SPACING = 768
# This seed makes chunk hashes computed in Python workers match Spark's ``xxhash64``.
_HASH_SEED = 42


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` per document.

    In each group of equal texts, exactly one row with the largest ID is kept, even if rows are duplicated. Null IDs
    sort first, and a null text equals an empty one. Collisions in ``chunk_hash`` do not affect the result.
    """
    manifests = build_chunk_manifests(docs, chunk_hash)
    groups = manifests.groupBy("recipe").agg(
        F.max(struct(*ROW_KEY, "row_no")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return join_details(manifests, groups, ["recipe"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_no = keeper.row_no AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their columns."""
    return apply_keep_flags(docs, find_exact_duplicates(docs))


def build_chunk_manifests(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Materialize each document's ``ROW_KEY``, unique ``row_no``, ``text_sha256`` and chunk manifest (``recipe``).

    If distinct chunks collide on a hash, the manifests also include their bytes to disambiguate them.
    """
    chunked_docs = select_keyed_texts(docs).select(
        "*",
        text_column("text", _compute_digests, "string").alias("text_sha256"),
        text_column(
            "text",
            _compute_chunk_metadata,
            "array<struct<start int, length int, hash long>>",
        ).alias("outline"),
    )
    chunk_bytes = _extract_chunks(col("text"), col("outline"))
    if chunk_hash is xxhash64:
        chunk_ids = col("outline.hash")
    else:
        chunk_ids = transform(
            chunk_bytes, lambda chunk: chunk_hash(_ascii_lower(chunk))
        )
    row_no = monotonically_increasing_id().alias("row_no")
    manifests = settle(
        chunked_docs.select(*ROW_KEY, row_no, "text_sha256", chunk_ids.alias("recipe"))
    )
    chunks_with_ids = arrays_zip(
        chunk_ids.alias("chunk_id"), chunk_bytes.alias("chunk")
    )
    chunks = chunked_docs.select(
        *ROW_KEY, posexplode(chunks_with_ids).alias("position", "piece")
    )
    chunks = chunks.select(*ROW_KEY, "position", "piece.*")

    def get_normalized_chunks(ids: DataFrame) -> DataFrame:
        return filter_by_keys(chunks, [chunks["chunk_id"]], ids).withColumn(
            "chunk", _ascii_lower(col("chunk"))
        )

    with scratch_scope():
        duplicate_ids = _find_duplicate_chunk_ids(
            manifests.select(explode("recipe").alias("chunk_id"))
        )
        colliding_ids = _find_duplicate_chunk_ids(
            get_normalized_chunks(duplicate_ids).select("chunk_id", "chunk").distinct()
        )
        if colliding_ids.isEmpty():
            return manifests
        collisions = get_normalized_chunks(colliding_ids).distinct().groupBy(*ROW_KEY)
        collisions = collisions.agg(
            sort_array(collect_list(struct("position", "chunk"))).alias("spelled")
        )
        resolved = join_details(manifests, collisions, ROW_KEY, "left").withColumn(
            "recipe", struct("recipe", "spelled")
        )
        return settle(resolved.drop("spelled"), outlive_scope=True)


def find_chunk_boundaries(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries and the offsets of each text's chunks. An empty text has no chunks.

    A chunk starts where the hash of the next eight bytes is below a threshold, so edits move only nearby boundaries.
    """
    candidates = np.flatnonzero(
        texts.windows() * HASH_MULTIPLIER < 2**64 // CUT_SPACING
    ).tolist()
    candidates.append(len(texts.data) + MAX_CHUNK_BYTES)
    boundaries, offsets = [0], [0]
    for end in texts.offsets[1:].tolist():
        while (start := boundaries[-1]) < end:
            boundary = min(
                candidates[bisect_left(candidates, start + MIN_CHUNK_BYTES)],
                start + MAX_CHUNK_BYTES,
            )
            boundaries.append(boundary if boundary + MIN_CHUNK_BYTES <= end else end)
        offsets.append(len(boundaries) - 1)
    return np.array(boundaries), np.array(offsets)


def _compute_digests(strings: pa.Array) -> pa.Array:
    texts = TextBuffer.of(pc.ascii_lower(strings))
    digests = [
        hashlib.sha256(texts.data[start:end]).hexdigest()
        for start, end in pairwise(texts.offsets.tolist())
    ]
    return pa.array(digests, pa.string())


def _compute_chunk_metadata(strings: pa.Array) -> pa.Array:
    """Return the 1-based start byte, length and hash of each chunk of each lower-cased text."""
    texts = TextBuffer.of(pc.ascii_lower(strings))
    boundaries, offsets = find_chunk_boundaries(texts)
    starts = boundaries[:-1] - texts.offsets[offsets_to_group_ids(offsets)] + 1
    view = texts.data.data
    hashes = [
        xxhash.xxh64_intdigest(view[start:end], _HASH_SEED)
        for start, end in pairwise(boundaries.tolist())
    ]
    fields = [
        starts.astype(np.int32),
        np.diff(boundaries).astype(np.int32),
        np.array(hashes, np.uint64).view(np.int64),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length", "hash"]), offsets
    )


def _extract_chunks(text: Column, chunk_metadata: Column) -> Column:
    """Extract the bytes of each chunk in ``chunk_metadata``, preserving the original case."""

    def slice_chunks(text_bytes: Column) -> Column:
        return transform(
            chunk_metadata,
            lambda chunk: substring(text_bytes, chunk["start"], chunk["length"]),
        )

    # Bind the text as a lambda argument so it is cast to binary once rather than once per chunk.
    return transform(array(text.cast("binary")), slice_chunks)[0]


def _ascii_lower(chunk: Column) -> Column:
    """Lower-case A-Z in bytes that may start or end mid-character. Latin-1 round-trips all other bytes unchanged."""
    lowercased = translate(
        decode(chunk, "ISO-8859-1"), string.ascii_uppercase, string.ascii_lowercase
    )
    return encode(lowercased, "ISO-8859-1")


def _find_duplicate_chunk_ids(chunks: DataFrame) -> DataFrame:
    return settle(
        chunks.groupBy("chunk_id").count().filter("count > 1").select("chunk_id")
    )
