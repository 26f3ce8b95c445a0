"""Exact token counting with a finite-state transducer, without materializing tokens.

Byte-pair encoding needs only bounded lookahead, so it can be compiled into a deterministic transducer. A state
holds the pending bytes whose tokenization may still change, and each transition outputs the number of tokens it
finalizes. The full transducer would be very large, so workers compile transitions lazily.

Texts are split into fixed-length chunks that are processed in parallel. Each chunk yields a state map from its
possible entry states to the exit state and the number of tokens emitted. A parallel prefix scan composes the maps
of each text. No shuffle is needed, and the vocabulary, whose size is fixed by the tokenizer file, is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from playmart.llm.batches import text_column
from playmart.llm.pieces import NOT_SPECIAL_TOKEN, PreTokenizedBatch
from playmart.llm.spans import counts_to_offsets, concat_ranges
from playmart.llm.tables import text_or_empty
from playmart.llm.vocabulary import (
    NUM_BYTE_VALUES,
    NUM_SYMBOLS,
    Vocabulary,
    load_vocabulary,
)

CHUNK_SYMBOLS = 128
LOOK_BACK_SYMBOLS = 16
CHUNKS_SIDE_BY_SIDE = 10_000
# Above this many states, the transition cache is cleared and transitions are recompiled on demand.
CACHED_STATES = 300_000

# The input alphabet is the bytes, the bytes that end a pre-token (offset by NUM_BYTE_VALUES), and these two symbols.
_SKIP = NUM_SYMBOLS
_SPECIAL_TOKEN = NUM_SYMBOLS + 1
_START = b""
# Transitions are stored in lazily allocated pages of 32 symbols. Each entry packs the next state and a token count.
_PAGE_BITS, _COUNT_BITS, _UNCOMPILED = 5, 9, -1
_PAGES_PER_STATE = (_SPECIAL_TOKEN >> _PAGE_BITS) + 1


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    doc_counts = docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    )
    return doc_counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count tokens as the ``tokenizers`` library would, without added BOS or EOS tokens. Null text counts as 0.

    A special token's string counts as a single token. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    transducer = SparkSession.active().sparkContext.broadcast(
        CountingTransducer(load_vocabulary(tokenizer_file))
    )
    return text_column(
        make_valid_utf8(text),
        lambda texts: pa.array(transducer.value.count(texts)),
        "long",
    )


def compose_maps(successors: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the number of tokens emitted from each state map entry to the end of its text.

    ``successors`` links each entry to the next chunk's entry for its exit state, or to -1 at the end of a text.
    Each scan step composes every map with its successor, doubling the number of chunks it covers.
    """
    successors = np.append(successors, -1)
    token_counts = np.append(token_counts, 0)
    while (successors >= 0).any():
        successors, token_counts = (
            successors[successors],
            token_counts + token_counts[successors],
        )
    return token_counts[:-1]


class CountingTransducer:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._discard_transitions()

    def count(self, strings: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks, chunk_offsets = _split_into_chunks(
            self._vocabulary.splitter.split(strings)
        )
        successors = np.arange(1, len(chunks) + 1)
        successors[chunk_offsets[1:] - 1] = -1
        lookbacks = np.roll(chunks[:, -LOOK_BACK_SYMBOLS:], 1, axis=0)

        # The transducer converges quickly from any state, so a short lookback almost always predicts the entry state.
        entry_states = []
        exit_states = []
        token_counts = []
        for start in range(0, len(chunks), CHUNKS_SIDE_BY_SIDE):
            batch = slice(start, start + CHUNKS_SIDE_BY_SIDE)
            self._make_room()
            entry_state_ids, _ = self._run(
                np.zeros(len(chunks[batch]), np.int32), lookbacks[batch]
            )
            exit_state_ids, batch_counts = self._run(entry_state_ids, chunks[batch])
            entry_states += [self._pending[state] for state in entry_state_ids.tolist()]
            exit_states += [self._pending[state] for state in exit_state_ids.tolist()]
            token_counts += batch_counts.tolist()

        # After a misprediction, add map entries for the actual state to later chunks until the prediction matches again.
        successors, entry = successors.tolist(), 0
        for chunk_index in range(1, len(chunks)):
            if successors[entry] < 0 or exit_states[entry] == entry_states[chunk_index]:
                entry = chunk_index
                continue
            state, count = self._run_one(
                exit_states[entry], chunks[chunk_index].tolist()
            )
            successors[entry] = entry = len(successors)
            successors.append(chunk_index + 1 if successors[chunk_index] >= 0 else -1)
            exit_states.append(state)
            token_counts.append(count)
        return compose_maps(
            np.array(successors, np.int64), np.array(token_counts, np.int64)
        )[chunk_offsets[:-1]]

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state, and return the exit states and token counts."""
        token_counts = np.zeros(len(states), np.int32)
        for symbols in np.ascontiguousarray(chunks.T, np.int32):
            entries = self._entries_for(states, symbols)
            missing = np.flatnonzero(entries == _UNCOMPILED)
            entries[missing] = list(
                map(
                    self._transition,
                    states[missing].tolist(),
                    symbols[missing].tolist(),
                )
            )
            states = entries >> _COUNT_BITS
            token_counts += entries & (2**_COUNT_BITS - 1)
        return states, token_counts

    def _run_one(self, pending: bytes, symbols: list[int]) -> tuple[bytes, int]:
        self._make_room()
        state, total_tokens = self._state_of(pending), 0
        for symbol in symbols:
            state, count = divmod(self._transition(state, symbol), 2**_COUNT_BITS)
            total_tokens += count
        return self._pending[state], total_tokens

    def _entries_for(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        pages = self._pages.take(states * _PAGES_PER_STATE + (symbols >> _PAGE_BITS))
        return self._entries.take(pages + (symbols & (2**_PAGE_BITS - 1)))

    def _transition(self, state: int, symbol: int) -> int:
        """Return the packed entry for a transition, compiling it on a cache miss."""
        page, offset = divmod(symbol, 2**_PAGE_BITS)
        page += state * _PAGES_PER_STATE
        if not (start := self._pages.item(page)):
            start = self._pages[page] = self._entries_used
            self._entries_used += 2**_PAGE_BITS
            self._entries = _ensure_capacity(
                self._entries, self._entries_used, _UNCOMPILED
            )
        if (entry := self._entries.item(start + offset)) == _UNCOMPILED:
            pending, count = self._compile(self._pending[state], symbol)
            if count >= 2**_COUNT_BITS:
                raise OverflowError(
                    "the vocabulary looks further ahead than a transition can count"
                )
            entry = self._entries[start + offset] = (
                self._state_of(pending) << _COUNT_BITS | count
            )
        return entry

    def _compile(self, pending: bytes, symbol: int) -> tuple[bytes, int]:
        """Return the bytes still pending after consuming ``symbol``, and the number of tokens it finalizes."""
        if symbol >= NUM_SYMBOLS:
            return pending, symbol == _SPECIAL_TOKEN
        vocabulary = self._vocabulary
        last_token_ids, state = vocabulary.last_tokens(
            [*pending, symbol if vocabulary.word_end else symbol % NUM_BYTE_VALUES]
        )
        ends = vocabulary.token_ends(last_token_ids, len(last_token_ids))
        if symbol >= NUM_BYTE_VALUES:
            return _START, len(ends)
        # An incomplete token starts at a suffix that the automaton can extend. A boundary is final if it appears
        # in the encoding of every prefix preceding such a suffix.
        final_boundaries = set(ends)
        while state:
            if vocabulary.can_grow[state]:
                final_boundaries.intersection_update(
                    vocabulary.token_ends(
                        last_token_ids, len(last_token_ids) - vocabulary.depth[state]
                    )
                )
            state = vocabulary.suffix[state]
        return bytes([*pending, symbol][max(final_boundaries, default=0) :]), len(
            final_boundaries
        )

    def _state_of(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._pages = _ensure_capacity(
                self._pages, len(self._pending) * _PAGES_PER_STATE, 0
            )
        return state

    def _make_room(self) -> None:
        if len(self._pending) > CACHED_STATES:
            self._discard_transitions()

    def _discard_transitions(self) -> None:
        self._pending, self._states = [_START], {_START: 0}
        self._pages = np.zeros(_PAGES_PER_STATE, np.int32)
        # The first page stays empty as a sentinel for all unallocated pages.
        self._entries = np.full(2**_PAGE_BITS, _UNCOMPILED, np.int32)
        self._entries_used = len(self._entries)


def _ensure_capacity(table: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        table
        if size <= len(table)
        else np.pad(table, (0, size * 3 // 2 - len(table)), constant_values=fill_value)
    )


def _split_into_chunks(batch: PreTokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the input symbols, one row per chunk, and each text's chunk offsets. Every text has at least one chunk."""
    texts, boundaries, special_ids, is_dropped = batch
    symbols = texts.data.astype(np.uint16)
    symbols[boundaries[1:] - 1] += NUM_BYTE_VALUES
    skipped = np.flatnonzero(is_dropped | (special_ids != NOT_SPECIAL_TOKEN))
    symbols[
        concat_ranges(
            boundaries[skipped], boundaries[skipped + 1] - boundaries[skipped]
        )
    ] = _SKIP
    symbols[boundaries[:-1][special_ids != NOT_SPECIAL_TOKEN]] = _SPECIAL_TOKEN
    chunk_offsets = counts_to_offsets(np.diff(texts.offsets) // CHUNK_SYMBOLS + 1)
    padded = np.full(chunk_offsets[-1] * CHUNK_SYMBOLS, _SKIP, np.uint16)
    for padded_start, start, end in zip(
        (chunk_offsets * CHUNK_SYMBOLS).tolist(),
        texts.offsets.tolist(),
        texts.offsets[1:].tolist(),
    ):
        padded[padded_start : padded_start + end - start] = symbols[start:end]
    return padded.reshape(-1, CHUNK_SYMBOLS), chunk_offsets
