"""Fixed-size Lempel-Ziv fingerprints for estimating compression-based text similarity.

A text is parsed into dictionary phrases, each the shortest byte sequence not yet in the dictionary. Texts that
would compress well together share many phrases, so the Jaccard index of their phrase sets measures their similarity
(Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017). A fingerprint
is a MinHash signature: phrase hashes are partitioned into bins, and each bin stores its minimum in truncated form.

As in Lempel-Ziv compressors, the dictionary is bounded: it resets every ``BLOCK_BYTES``. The phrase set is the
union over all blocks, so it covers the whole text. Fingerprinting requires no shuffle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    substring,
    when,
)

from playmart.llm.batches import bounded_slices, text_column
from playmart.llm.spans import (
    Spans,
    TextBuffer,
    counts_to_offsets,
    offsets_to_group_ids,
)

BLOCK_BYTES = 16 * 2**10
BINS = 128
BIN_HASH_BYTES = 2
SLICE_BYTES = 8 * 2**20

# Number of parser steps between end-of-block checks. Each block is padded by as many bytes to absorb the overrun.
_PADDING_BYTES = 64
_PHRASE_BATCH_SIZE = 2**17
_EMPTY_PHRASE_HASH = np.iinfo(np.uint64).max


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``fingerprint``."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic binary fingerprint of a text. A null or empty text yields all zeros."""
    return text_column(text, _compute_signatures, "binary", SLICE_BYTES)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The standard error is at most 0.045. Two empty texts have similarity 1, and a null fingerprint yields null.
    """

    def get_bin_hash(signature: Column | str, start: Column) -> Column:
        return substring(signature, start, BIN_HASH_BYTES)

    bin_starts = sequence(lit(1), lit(BINS * BIN_HASH_BYTES), lit(BIN_HASH_BYTES))
    empty = lit(bytes(BIN_HASH_BYTES))
    n_mismatched = size(
        F.filter(
            bin_starts, lambda pos: get_bin_hash(left, pos) != get_bin_hash(right, pos)
        )
    )
    n_nonempty = size(
        F.filter(
            bin_starts,
            lambda pos: (get_bin_hash(left, pos) != empty)
            | (get_bin_hash(right, pos) != empty),
        )
    )
    return when(
        isnotnull(left) & isnotnull(right),
        1 - n_mismatched / greatest(n_nonempty, lit(1)),
    )


def parse_phrases(texts: TextBuffer) -> Spans:
    """Split texts into Lempel-Ziv phrases. Any trailing bytes in a block also form a phrase."""
    bounds = [
        pos
        for start, end in pairwise(texts.offsets.tolist())
        for pos in range(start, end, BLOCK_BYTES)
    ]
    bounds = np.array([*bounds, len(texts.data)])
    padding = bytes(_PADDING_BYTES)
    padded = np.frombuffer(
        padding.join(
            [*(texts.data[start:end] for start, end in pairwise(bounds)), padding]
        ),
        np.uint8,
    )
    padded_starts = bounds[:-1] + _PADDING_BYTES * np.arange(len(bounds) - 1)
    is_phrase_end = _parse_blocks(
        padded, padded_starts, padded_starts + np.diff(bounds)
    )

    is_boundary = np.zeros(len(texts.data) + 1, bool)
    for (start, end), padded_start in zip(
        pairwise(bounds.tolist()), padded_starts.tolist()
    ):
        is_boundary[start + 1 : end + 1] = is_phrase_end[
            padded_start : padded_start + end - start
        ]
    is_boundary[bounds] = True
    phrase_bounds = np.flatnonzero(is_boundary)
    return Spans(
        phrase_bounds[:-1],
        phrase_bounds[1:],
        np.searchsorted(phrase_bounds, texts.offsets),
    )


def _parse_blocks(
    data: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the last byte of each phrase. Parsing is vectorized across blocks.

    Each block stores its dictionary in its own region of a shared hash table. A phrase is keyed by its last byte
    and the slot of its prefix phrase. At each step, a block either finds its key and advances, inserts the key and
    starts a new phrase, or hits a collision and tries the next slot (linear probing).
    """
    capacity = 2 ** np.ceil(np.log2(ends - positions + _PADDING_BYTES + 1)).astype(
        np.int64
    )
    table = np.zeros(capacity.sum(), np.uint32)
    base, mask = counts_to_offsets(capacity)[:-1], (capacity - 1).astype(np.uint32)
    is_phrase_end = np.zeros(len(data), bool)
    one = np.uint32(1)
    byte_bits = np.uint32(8)
    multiplier = np.uint32(0x9E3779B1)
    shift = np.uint32(17)

    key = one << byte_bits | data[positions]
    slot = key * multiplier >> shift & mask
    while len(positions):
        for _ in range(_PADDING_BYTES):
            table_idx = base + slot
            stored_key = table[table_idx]
            is_new = stored_key == 0
            is_hit = stored_key == key
            table[table_idx] = stored_key + key * is_new
            is_phrase_end[positions] = is_new
            should_advance = is_new | is_hit
            positions = positions + should_advance
            key = np.where(
                should_advance,
                ((slot + one) * is_hit + one) << byte_bits | data[positions],
                key,
            )
            slot = (
                np.where(should_advance, key * multiplier >> shift, slot + one) & mask
            )
        is_active = positions < ends
        positions, ends, base, mask, key, slot = (
            values[is_active] for values in (positions, ends, base, mask, key, slot)
        )
    return is_phrase_end


def _compute_signatures(strings: pa.Array) -> pa.Array:
    texts = TextBuffer.of(strings)
    starts, ends, offsets = parse_phrases(texts)
    min_hashes = np.full(len(strings) * BINS, _EMPTY_PHRASE_HASH)
    for rows in bounded_slices(np.diff(offsets), _PHRASE_BATCH_SIZE):
        phrases = slice(offsets[rows.start], offsets[rows.stop])
        base_offset = texts.offsets[rows.start]
        hashes = TextBuffer.of(strings[rows]).hashes(
            starts[phrases] - base_offset, ends[phrases] - base_offset
        )
        row_ids = rows.start + offsets_to_group_ids(offsets[rows.start : rows.stop + 1])
        np.minimum.at(
            min_hashes, row_ids * BINS + (hashes % BINS).view(np.int64), hashes
        )
    # The high bits of a minimum are mostly zero, so derive the bin hash from the low bits. 0 denotes an empty bin.
    bin_hashes = np.where(
        min_hashes == _EMPTY_PHRASE_HASH,
        0,
        min_hashes // BINS % (256**BIN_HASH_BYTES - 1) + 1,
    ).astype(f">u{BIN_HASH_BYTES}")
    return pa.array(
        [row.tobytes() for row in bin_hashes.reshape(-1, BINS)], pa.binary()
    )
