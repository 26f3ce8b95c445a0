"""Pre-tokenization: split texts into the pieces that a byte-pair tokenizer encodes independently.

Two modes are supported. In both, a piece is an English contraction or a run of letters, of numbers or of other
symbols. Byte-level mode keeps whitespace and attaches a space to the following piece. Word mode normalises to
lower-case NFC, drops whitespace and splits numbers into single digits. Whether a piece starts at a character
depends only on a few neighbours, so boundary detection is vectorised over all bytes of a batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from playmart.llm.spans import TextBuffer, counts_to_offsets

LETTER, NUMBER, SPACE, MARK = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
NOT_SPECIAL_TOKEN = -1

# The tokenizer file settings that identify word mode.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Unicode versions differ, so classify characters with the tokenizers library, which defines the file format.
_CHAR_CLASS_FILTERS = {
    char_class: normalizers.Replace(Regex(pattern), "")
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items()
}
_NFC_LOWERCASE = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
# Text without these characters is already in NFC and lower-cases identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-˿‐-‧]")


class PreTokenizedBatch(NamedTuple):
    """Normalised texts split into pieces. Piece ``i`` covers the byte range ``[cuts[i], cuts[i + 1])``."""

    texts: TextBuffer
    cuts: np.ndarray
    special: np.ndarray
    """The special token id of each piece, or ``NOT_SPECIAL_TOKEN`` for regular pieces."""
    is_dropped: np.ndarray


@dataclass(frozen=True)
class PreTokenizer:
    by_words: bool
    specials: dict[str, int]

    @classmethod
    def of(cls, config: dict) -> PreTokenizer:
        """Build a pre-tokenizer from a parsed tokenizer file. Raise ``ValueError`` for unsupported settings."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        normalizer = config["normalizer"]
        *splits, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        uses_regex = last.get("use_regex", True)
        by_bytes = not splits and uses_regex and not normalizer
        by_words = splits == [_WORD_SPLIT] and not uses_regex
        by_words = (
            by_words and (normalizer or {}).get("normalizers") == _WORD_NORMALIZERS
        )
        if (
            last.get("type") != "ByteLevel"
            or last["add_prefix_space"]
            or not (by_bytes or by_words)
        ):
            raise ValueError(
                "the tokenizer normalises or splits text in a way that is not supported"
            )
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match their exact text")
        return cls(by_words, {token["content"]: token["id"] for token in added_tokens})

    def split(self, strings: pa.Array) -> PreTokenizedBatch:
        """Split valid UTF-8 texts into pieces. Every occurrence of a special token becomes its own piece."""
        segments, segment_ids, counts = self._segments(strings.to_pylist())
        buffer = TextBuffer.of(pa.array(segments, pa.large_string()))
        char_classes = _classify_bytes(buffer.data)
        is_start = self._beginnings(buffer, char_classes)
        special_segments = np.flatnonzero(segment_ids != NOT_SPECIAL_TOKEN)
        for segment in special_segments:
            is_start[buffer.offsets[segment] + 1 : buffer.offsets[segment + 1]] = False
        piece_offsets = np.flatnonzero(is_start)
        special_ids = np.full(len(piece_offsets) - 1, NOT_SPECIAL_TOKEN, np.int32)
        special_ids[
            np.searchsorted(piece_offsets, buffer.offsets[special_segments])
        ] = segment_ids[special_segments]
        is_dropped = (
            (char_classes[piece_offsets[:-1]] == SPACE)
            & (special_ids == NOT_SPECIAL_TOKEN)
            & self.by_words
        )
        return PreTokenizedBatch(
            TextBuffer(buffer.data, buffer.offsets[counts_to_offsets(counts)]),
            piece_offsets,
            special_ids,
            is_dropped,
        )

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split on special tokens and normalise the rest. Return the segments, their ids and the count per text."""
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.specials, key=len, reverse=True)))})"
        )
        segments, ids, counts = [], [], []
        for text in texts:
            parts = (
                special_pattern.split(text)
                if any(token in text for token in self.specials)
                else [text]
            )
            counts.append(len(parts))
            for part in parts:
                ids.append(
                    self.specials.get(part, NOT_SPECIAL_TOKEN)
                    if len(parts) > 1
                    else NOT_SPECIAL_TOKEN
                )
                segments.append(
                    _normalize_text(part)
                    if self.by_words and ids[-1] == NOT_SPECIAL_TOKEN
                    else part
                )
        return segments, np.array(ids, np.int32), np.array(counts, np.int64)

    def _beginnings(self, segments: TextBuffer, char_classes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a piece, with a trailing ``True`` as an end sentinel."""
        data = segments.data
        is_segment_boundary = np.zeros(len(data) + 4, bool)
        is_segment_boundary[segments.offsets] = True
        is_start = is_segment_boundary[: len(data) + 1].copy()
        class_changes = char_classes[1:] != char_classes[:-1]
        if self.by_words:
            is_start[1:-1] |= class_changes | (
                (char_classes[1:] == NUMBER) & ~_is_continuation_byte(data[1:])
            )
        else:
            is_start[1:-1] |= class_changes & (data[:-1] != ord(" "))
            # Split off the last character of a whitespace run unless the run ends the segment.
            last_space = np.flatnonzero(
                class_changes
                & (char_classes[:-1] == SPACE)
                & ~is_segment_boundary[1 : len(data)]
                & ~is_start[:-2]
            )
            for _ in range(2):
                last_space -= _is_continuation_byte(data[last_space])
            is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def _normalize_text(text: str) -> str:
    return (
        text.lower()
        if text.isascii() or not _NON_LATIN_PATTERN.search(text)
        else _NFC_LOWERCASE.normalize_str(text)
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@cache
def _classify_code_point(code: int) -> int:
    return next(
        (
            char_class
            for char_class, char_filter in _CHAR_CLASS_FILTERS.items()
            if not char_filter.normalize_str(chr(code))
        ),
        MARK,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(bytes(map(_classify_code_point, range(256)))),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_indices, code_points = pd.factorize(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    class_lookup = np.array(
        [_classify_code_point(code) for code in code_points.tolist()], np.uint8
    )
    char_classes[non_ascii] = class_lookup[code_indices][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes
