"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the corresponding decoding.

For each prefix of a pre-tokenized piece, the vocabulary's automaton lists the tokens that are suffixes of it, and
compatibility checks select the last token of its encoding. Backtracking from the end of the piece yields exactly
the same ids as the ``tokenizers`` library, without added BOS or EOS tokens, in time linear in the text length.

No shuffle is needed. A task deduplicates the pieces in each slice and encodes them with vectorized operations. The
compiled vocabulary is broadcast; its size depends only on the tokenizer file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8

from playmart.llm.batches import bounded_slices, map_texts, ship_package
from playmart.llm.pieces import NOT_SPECIAL_TOKEN
from playmart.llm.spans import (
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from playmart.llm.vocabulary import (
    CHAR_TO_BYTE,
    NUM_BYTE_VALUES,
    NUM_SYMBOLS,
    BoundedCache,
    Vocabulary,
    load_vocabulary,
)

SLICE_TOKENS = 2**20
# Longer pieces are too rare to benefit from vectorization.
MAX_VECTORIZED_BYTES = 24


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each document. Null or empty text yields an empty array.

    ``with_decoded`` adds a ``decoded`` column in the same pass, matching the output of ``decode``. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(docs, tokenizer_file)

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)] if with_decoded else [ids]

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return map_texts(
        texts, encode_slice, "token_ids array<int>" + ", decoded string" * with_decoded
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into the ``decoded`` column, including special tokens.

    A null array decodes to an empty string, and null or out-of-vocabulary ids are skipped. If the tokenizer
    file has no decoder, the token strings are joined with spaces.
    """
    codec = _broadcast_codec(encoded, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in bounded_slices(
                pc.list_value_length(ids).to_numpy(), SLICE_TOKENS
            ):
                yield codec.value.decode(ids[row_slice])

    ship_package(encoded.sparkSession)
    max_id = codec.value.vocabulary.size - 1
    valid_ids = F.filter(
        coalesce("token_ids", array()), lambda token_id: token_id.between(0, max_id)
    )
    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")(valid_ids))


class Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._longest, self._shorter, self._lengths = (
            np.array(table)
            for table in (vocabulary.longest, vocabulary.shorter, vocabulary.lengths)
        )
        tokens = [
            vocabulary.names.get(token_id, "") for token_id in range(vocabulary.size)
        ]
        if vocabulary.decoder is None:
            self._spellings = pa.array([token.encode() for token in tokens])
            self._separator = b" "
        elif vocabulary.decoder == "ByteLevel":
            self._spellings = pa.array([_token_to_bytes(token) for token in tokens])
            self._separator = b""
        else:
            raise ValueError(f"the decoder {vocabulary.decoder} is not supported")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        buffer, boundaries, special_ids, is_dropped = self.vocabulary.splitter.split(
            texts
        )
        retained_idx = np.flatnonzero(~is_dropped)
        pieces = buffer.cut_at(boundaries).take(retained_idx).dictionary_encode()
        ids, offsets = self._encode_pieces(TextBuffer.of(pieces.dictionary))
        piece_idx = pieces.indices.to_numpy()
        special_ids = special_ids[retained_idx]
        starts = offsets[piece_idx]
        counts = np.diff(offsets)[piece_idx]
        special_idx = np.flatnonzero(special_ids != NOT_SPECIAL_TOKEN)
        starts[special_idx], counts[special_idx] = (
            len(ids) + np.arange(len(special_idx)),
            1,
        )
        token_ids = np.concatenate([ids, special_ids[special_idx]])[
            concat_ranges(starts, counts)
        ]
        return to_list_array(
            token_ids,
            counts_to_offsets(counts)[
                np.searchsorted(boundaries[retained_idx], buffer.offsets)
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(pc.list_value_length(ids).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids.flatten()), offsets), self._separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _encode_pieces(self, pieces: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning the flattened token ids and per-piece offsets."""
        starts = pieces.offsets[:-1]
        ends = pieces.offsets[1:]
        symbols = pieces.data.astype(np.int64)
        if self.vocabulary.word_end:
            symbols[ends - 1] += NUM_BYTE_VALUES
        is_short = ends - starts <= MAX_VECTORIZED_BYTES
        is_token_end = np.zeros(len(symbols), bool)

        last_ids = self._last_tokens(symbols, starts[is_short], ends[is_short])
        pos = ends[is_short] - 1
        active_starts = starts[is_short]
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._lengths[last_ids[pos]]
            pos, active_starts = (
                pos[pos >= active_starts],
                active_starts[pos >= active_starts],
            )

        for start, end in zip(starts[~is_short].tolist(), ends[~is_short].tolist()):
            last_ids[start:end] = piece_last_ids = self.vocabulary.last_tokens(
                symbols[start:end].tolist()
            )[0]
            is_token_end[
                np.add(
                    self.vocabulary.token_ends(piece_last_ids, end - start), start - 1
                )
            ] = True
        token_end_pos = np.flatnonzero(is_token_end)
        return last_ids[token_end_pos].astype(np.int32), np.searchsorted(
            token_end_pos, pieces.offsets
        )

    def _last_tokens(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Vectorized ``Vocabulary.last_tokens``: advance all pieces by one symbol per iteration."""
        vocabulary = self.vocabulary
        last_ids = np.zeros(len(symbols), np.int64)
        pos = starts
        states = np.zeros(len(starts), np.int64)
        prefix_len = 1
        while len(pos):
            states = _lookup_cached(
                vocabulary.moves, states * NUM_SYMBOLS + symbols[pos]
            )
            last_ids[pos] = self._longest[states]
            unresolved = pos[self._lengths[last_ids[pos]] < prefix_len]
            while len(unresolved):
                candidates = last_ids[unresolved]
                prev_ids = last_ids[unresolved - self._lengths[candidates]]
                unresolved = unresolved[
                    _lookup_cached(
                        vocabulary.compatible, prev_ids * vocabulary.size + candidates
                    )
                    == 0
                ]
                last_ids[unresolved] = self._shorter[last_ids[unresolved]]
            has_next = pos + 1 < ends
            pos = pos[has_next] + 1
            states = states[has_next]
            ends = ends[has_next]
            prefix_len = prefix_len + 1
        return last_ids


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Broadcast[Codec]:
    return df.sparkSession.sparkContext.broadcast(
        Codec(load_vocabulary(tokenizer_file))
    )


def _lookup_cached(cache: BoundedCache, keys: np.ndarray) -> np.ndarray:
    codes, unique_keys = pd.factorize(keys)
    return np.fromiter(
        map(cache.__getitem__, unique_keys.tolist()), np.int64, len(unique_keys)
    )[codes]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
