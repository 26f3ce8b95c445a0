"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts at every sentence. All spans are hashed and grouped over the whole corpus, and every occurrence of a
span after the first is removed, as in Raffel et al., "Exploring the Limits of Transfer Learning with a Unified
Text-to-Text Transformer" (2020). Only hashes and offsets are grouped; no text is shuffled until the ranges to
remove are known.

A sentence ends at a line break, at ``.``, ``!`` or ``?`` before whitespace (a closing quote or bracket may come
between), and at the full-width forms of these marks. Spans are compared by a 128-bit hash that ignores ASCII
whitespace and the case of A-Z.

A passage quoted from the middle of one long sentence to the middle of another may contain no complete span. Such a
passage falls back to a content-defined word span, so that all its occurrences produce the same one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from playmart.llm.batches import map_texts
from playmart.llm.spans import (
    Spans,
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from playmart.llm.tables import (
    ROW_KEY,
    join_details,
    broadcast_if_small,
    select_keyed_texts,
    settle,
    text_or_empty,
)
from playmart.sources.scratch import scratch_scope

SENTENCE_TERMINATORS = b".!?"
CLOSING_PUNCTUATION = b"\"')]"
FULL_WIDTH_TERMINATORS = "。！？"

_HASH_COLUMNS = ("hash_high", "hash_low")
_SPAN_FIELDS = {
    "hash_high": "long",
    "hash_low": "long",
    "start": "int",
    "end": "int",
    "seen_above": "boolean",
}
_LAST_ID = _NOWHERE = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Length settings for the span that starts at each sentence. Sizes count non-whitespace bytes.

    A span covers ``sentences`` sentences and is extended to ``min_bytes``, because short spans repeat by chance. It
    ends early once it reaches ``ample_bytes``, so that passages of one or two long sentences are detected too.

    Any ``passage_words`` consecutive words with no sentence span strictly inside get a span of ``quoted_words``
    words. It starts at the longest word from which it still fits in the passage; ties go to the earliest.
    """

    sentences: int = 3
    min_bytes: int = 128
    ample_bytes: int = 200
    passage_words: int = 50
    quoted_words: int = 40

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_bytes <= self.ample_bytes:
            raise ValueError(
                "a span needs a sentence and a byte at least, and ample_bytes can't be below min_bytes"
            )
        if not 1 <= self.quoted_words <= self.passage_words:
            raise ValueError("quoted_words must be from 1 to passage_words")


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_removed_bytes`` and ``removed`` ranges.

    Ranges are zero-based, end-exclusive UTF-8 byte offsets and include a sentence's leading whitespace.
    The first occurrence of a span is the earliest one in the document with the smallest id; null ids sort last.
    Rows that share an id are not deduplicated against each other. A text too short for a span is left unchanged.
    If ``rule.passage_words`` consecutive words repeat with the same line breaks, no later occurrence stays intact.
    """
    texts = select_keyed_texts(docs)
    with scratch_scope():
        ranges = settle(
            _merge_ranges(_find_duplicate_spans(texts, rule)), outlive_scope=True
        )
    ranges_by_doc = ranges.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
    joined = join_details(
        texts, broadcast_if_small(ranges_by_doc, ranges.count()), ROW_KEY, "left"
    ).select(
        "doc_id",
        text_or_empty().cast("binary").alias("bytes"),
        coalesce("removed", array()).alias("removed"),
    )
    remaining = zip_with(
        array_prepend("removed.end", 0),
        array_append("removed.start", length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    n_removed = expr(
        "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS n_removed_bytes"
    )
    return joined.select(
        "doc_id", concat_ws("", remaining).alias("text"), n_removed, "removed"
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the byte range of every occurrence of a span except the first."""
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _SPAN_FIELDS.items()
    )
    hashed = map_texts(
        texts,
        lambda strings: [_hash_spans(strings, rule)],
        f"spans array<struct<{fields}>>",
    )
    spans = settle(hashed.select(*ROW_KEY, inline("spans")))
    sort_id = coalesce("doc_id", lit(_LAST_ID))
    # A span repeated within one text is a duplicate regardless of the other texts, so it skips the join.
    candidates = spans.where("NOT seen_above").drop("seen_above")
    duplicate_hashes = (
        candidates.groupBy(*_HASH_COLUMNS)
        .agg(F.min(sort_id).alias("first_id"), F.count("*").alias("count"))
        .where("count > 1")
    )
    # Materialising the duplicate hashes frees the aggregation's shuffle files before the join writes its own.
    cross_doc_duplicates = join_details(
        candidates, settle(duplicate_hashes), _HASH_COLUMNS
    ).where(sort_id > col("first_id"))
    range_columns = [*ROW_KEY, "start", "end"]
    return (
        cross_doc_duplicates.select(*range_columns)
        .union(spans.where("seen_above").select(*range_columns))
        .distinct()
    )


def _merge_ranges(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges within each document."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("is_apart", col("start") > prev_max_end)
    numbered = numbered.withColumn("passage", count_if("is_apart").over(window))
    merged = numbered.groupBy(*ROW_KEY, "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("passage")


def _find_sentence_ends(texts: TextBuffer, is_blank: np.ndarray) -> np.ndarray:
    """Return the sorted offsets at which a sentence or text ends. Some fall in the whitespace after a sentence."""
    data = texts.data
    is_end = np.zeros(len(data) + 1, bool)
    is_end[texts.offsets] = True
    is_terminator = np.logical_or.reduce(
        [data == char for char in SENTENCE_TERMINATORS]
    )
    is_closing = (
        np.logical_or.reduce([data == char for char in CLOSING_PUNCTUATION])
        & ~is_end[:-1]
    )
    is_terminator[1:] |= is_terminator[:-1] & is_closing[1:]
    is_end[1:-1] |= (is_terminator[:-1] & is_blank[1:]) | (data[1:] == ord("\n"))
    lead_pos = np.flatnonzero(data[:-2] >= 0xE0)
    for first, second, third in map(str.encode, FULL_WIDTH_TERMINATORS):
        is_end[
            lead_pos[
                (data[lead_pos] == first)
                & (data[lead_pos + 1] == second)
                & (data[lead_pos + 2] == third)
            ]
            + 3
        ] = True
    return np.flatnonzero(is_end)


def _find_sentence_spans(
    bounds: np.ndarray, text_ends: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the starts and stops of the sentence spans that fit within their text. Both rows are sorted."""
    starts = bounds[:-1]
    min_index, max_index = (
        np.searchsorted(bounds, starts + size)
        for size in (rule.min_bytes, rule.ample_bytes)
    )
    stops = np.append(bounds, _NOWHERE)[
        np.clip(np.arange(len(starts)) + rule.sentences, min_index, max_index)
    ]
    return np.stack([starts, stops])[
        :, stops <= text_ends[np.searchsorted(text_ends, starts, "right")]
    ]


def _find_word_spans(
    words: Spans, sentence_spans: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the starts and stops of the fallback word spans for passages that contain no sentence span."""
    lengths = words.ends - words.starts
    if len(lengths) < rule.passage_words:
        return sentence_spans[:, :0]
    bounds, (starts, stops) = counts_to_offsets(lengths), sentence_spans
    passage_starts = concat_ranges(
        words.offsets[:-1],
        np.maximum(np.diff(words.offsets) - rule.passage_words + 1, 0),
    )
    earliest_stop = np.append(stops, _NOWHERE)[
        np.searchsorted(starts, bounds[passage_starts], "right")
    ]
    uncovered_starts = passage_starts[
        earliest_stop >= bounds[passage_starts + rule.passage_words]
    ]
    candidate_lengths = sliding_window_view(
        lengths, rule.passage_words - rule.quoted_words + 1
    )[uncovered_starts]
    anchors = pd.unique(uncovered_starts + candidate_lengths.argmax(axis=1))
    return np.stack([bounds[anchors], bounds[anchors + rule.quoted_words]])


def _merge_repeats(
    starts: np.ndarray, stops: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Merge each run of overlapping duplicates into its first span, in place. Return a mask of the spans to keep."""
    duplicates = np.flatnonzero(is_duplicate)
    keep_mask = ~is_duplicate
    running_max_stop = np.maximum.accumulate(stops[duplicates])
    is_run_start = starts[duplicates] >= np.append(0, running_max_stop)[:-1]
    stops[duplicates[is_run_start]] = running_max_stop[np.roll(is_run_start, -1)]
    keep_mask[duplicates[is_run_start]] = True
    return keep_mask


def _hash_spans(strings: pa.Array, rule: SpanRule) -> pa.ListArray:
    """Return each text's hashed spans in order. Intermediate offsets count non-whitespace bytes across the slice."""
    texts = TextBuffer.of(pc.ascii_lower(strings))
    is_blank = texts.is_blank()
    non_blank = np.flatnonzero(~is_blank)
    text_ends = np.searchsorted(non_blank, texts.offsets[1:])
    sentence_spans = _find_sentence_spans(
        pd.unique(np.searchsorted(non_blank, _find_sentence_ends(texts, is_blank))),
        text_ends,
        rule,
    )
    spans = np.hstack(
        [sentence_spans, _find_word_spans(texts.runs(~is_blank), sentence_spans, rule)]
    )
    spans = spans[:, np.lexsort(spans[::-1])]
    starts, stops = spans[:, np.diff(spans, prepend=-1).any(axis=0)]

    content = texts.data[non_blank].tobytes()
    text_index = np.searchsorted(text_ends, starts, "right")
    digests = [
        xxhash.xxh3_128_digest(content[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
    is_duplicate = (
        pd.DataFrame({"owner": text_index, "high": high, "low": low})
        .duplicated()
        .to_numpy()
    )
    keep_mask = _merge_repeats(starts, stops, is_duplicate)
    buffer_bounds = [
        np.where(count > 0, non_blank[count - 1] + 1, 0) for count in (starts, stops)
    ]
    relative_bounds = [
        np.maximum(bound - texts.offsets[text_index], 0).astype(np.int32)
        for bound in buffer_bounds
    ]
    fields = [field[keep_mask] for field in (high, low, *relative_bounds, is_duplicate)]
    offsets = np.searchsorted(text_index[keep_mask], np.arange(len(texts.offsets)))
    return to_list_array(
        pa.StructArray.from_arrays(fields, names=list(_SPAN_FIELDS)), offsets
    )
