"""Detect license names and notices in texts using a generalized suffix automaton.

The automaton indexes every contiguous word sequence of every template. Streaming a text through it yields the
matching statistics: the longest template match ending at each word. Names and one-line statements are detected
directly from these. For longer notices, long matches are chained in template order, so detection tolerates
substituted, inserted and deleted words.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Scanning requires no
shuffle, and the automaton's size depends only on the templates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from playmart.llm.batches import text_column
from playmart.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from playmart.llm.spans import TextBuffer

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 20
# Shorter notices must match in full, because changing one word can turn them into another license's notice.
MIN_CHAINED_WORDS = 16

_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_name": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_REPORT_TYPE = pa.struct({"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ordered ``findings`` (empty for a null or empty text).

    ``names`` and ``notices`` map templates of two or more words to labels. A finding has a ``label``, ``is_name``,
    ``start`` and ``end`` word offsets (0-based, end exclusive) and the ``coverage`` of its template. Every occurrence
    of a name is reported. A notice must reach ``min_coverage``; where notices overlap, only the best is reported.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(names, notices, min_coverage)
    )
    report = text_column(
        "text",
        lambda texts: scanner.value.scan(texts),
        from_arrow_type(_REPORT_TYPE).simpleString(),
    )
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


class SuffixAutomaton:
    """Generalized suffix automaton that recognizes all substrings of multiple sequences (Blumer et al., 1985).

    A state represents the substrings with the same end positions, stored in ``places`` as (sequence index, end).
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_idx, end)))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state:
                self.places[state].append(end_position)
                state = self.link[state]

    def advance(self, state: int, match_length: int, token: int) -> tuple[int, int]:
        """Consume one token and return the new state and longest match length."""
        while state and token not in self.moves[state]:
            state = self.link[state]
            match_length = self.length[state]
        return (
            (self.moves[state][token], match_length + 1)
            if token in self.moves[state]
            else (0, 0)
        )

    def matches(
        self, state: int, match_length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map end positions to lengths for matches of at least ``min_length`` tokens. Requires ``min_length >= 1``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while match_length >= min_length:
            match_lengths = (
                dict.fromkeys(self.places[state], match_length) | match_lengths
            )
            state = self.link[state]
            match_length = self.length[state]
        return match_lengths

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state({}, 0, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1


class _MatchChain(NamedTuple):
    """A chain that matches ``covered`` words of one template and spans ``start`` to ``end`` in the text."""

    covered: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    def __init__(
        self, names: Mapping[str, str], notices: Mapping[str, str], min_coverage: float
    ):
        hashes, offsets = _hash_words(pa.array([*names, *notices], pa.string()))
        tokens, vocabulary = pd.factorize(hashes)
        self._sizes: list[int] = np.diff(offsets).tolist()
        if min(self._sizes, default=0) < 2:
            raise ValueError(
                "there must be templates, and each needs two words at least"
            )
        self._labels = [*names.values(), *notices.values()]
        self._names = len(names)
        self._min_coverage = min_coverage
        self._words = pd.Index(vocabulary)
        self._pairs = pd.Index(
            np.delete(tokens[:-1] * len(vocabulary) + tokens[1:], offsets[1:-1] - 1)
        ).unique()
        self._automaton = SuffixAutomaton(
            template.tolist() for template in np.split(tokens, offsets[1:-1])
        )
        self._telling_length = [
            self._least_telling(state) for state in range(len(self._automaton.moves))
        ]

    def scan(self, strings: pa.Array) -> pa.Array:
        hashes, offsets = _hash_words(strings)
        statistics = np.array(
            list(self._matching_statistics(self._words.get_indexer(hashes), offsets)),
            np.int64,
        )
        statistics = statistics.reshape(-1, 3)
        row_ids = np.searchsorted(offsets, statistics[:, 0]) - 1
        statistics[:, 0] -= offsets[row_ids]
        findings: list[list[tuple]] = [[] for _ in range(len(strings))]
        for row_id, row_matches in groupby(
            zip(row_ids.tolist(), statistics.tolist()), key=lambda pair: pair[0]
        ):
            findings[row_id] = self._findings(match for _, match in row_matches)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(findings, pa.list_(_FINDING_TYPE))],
            fields=_REPORT_TYPE,
        )

    def _least_telling(self, state: int) -> int:
        """Return the minimum length at which a match in this state can be chained or covers a full template."""
        match_lengths = self._automaton.matches(state, self._automaton.length[state], 2)
        full_lengths = [
            length
            for (template, _), length in match_lengths.items()
            if length == self._sizes[template]
        ]
        return min([MIN_MATCH_WORDS, *full_lengths])

    def _matching_statistics(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the end, state and length of each match that reaches its state's minimum length.

        A multi-word match consists entirely of template bigrams, so only those are fed to the automaton.
        """
        is_bigram_end = np.zeros(len(tokens) + 1, bool)
        is_bigram_end[1:-1] = (tokens[:-1] >= 0) & (tokens[1:] >= 0)
        is_bigram_end[offsets] = False
        positions = np.flatnonzero(is_bigram_end)
        positions = positions[
            self._pairs.get_indexer(
                tokens[positions - 1] * len(self._words) + tokens[positions]
            )
            >= 0
        ]
        state = match_length = end = 0
        for pos, prev_token, token in zip(
            positions.tolist(),
            tokens[positions - 1].tolist(),
            tokens[positions].tolist(),
        ):
            if pos != end:
                state, match_length = self._automaton.advance(0, 0, prev_token)
            state, match_length = self._automaton.advance(state, match_length, token)
            end = pos + 1
            if match_length >= self._telling_length[state]:
                yield end, state, match_length

    def _findings(self, statistics: Iterable[Sequence[int]]) -> list[tuple]:
        candidates: list[tuple[int, _MatchChain]] = []
        long_matches: dict[int, dict[tuple[int, int], _MatchChain]] = defaultdict(dict)
        for end, state, match_length in statistics:
            for (template, template_end), length in self._automaton.matches(
                state, match_length, 2
            ).items():
                match = _MatchChain(length, end - length, end, template_end)
                if template < self._names or self._sizes[template] < MIN_CHAINED_WORDS:
                    candidates += [(template, match)] * (
                        length == self._sizes[template]
                    )
                elif length >= MIN_MATCH_WORDS:
                    # Key by start positions so that an extended match overwrites its shorter version.
                    long_matches[template][match.start, template_end - length] = match
        for template, matches in long_matches.items():
            min_covered = self._min_coverage * self._sizes[template]
            candidates += [
                (template, chain)
                for chain in _chain_matches(matches.values())
                if chain.covered >= min_covered
            ]

        selected = [
            (template, chain)
            for template, chain in candidates
            if template < self._names
        ]
        used_positions: set[int] = set()
        # Rank notices by matched words minus missing words, best first.
        for template, chain in sorted(
            candidates, key=lambda pair: self._sizes[pair[0]] - 2 * pair[1].covered
        ):
            if template >= self._names and used_positions.isdisjoint(
                range(chain.start, chain.end)
            ):
                used_positions.update(range(chain.start, chain.end))
                selected.append((template, chain))
        return [
            (
                self._labels[template],
                template < self._names,
                start,
                end,
                covered / self._sizes[template],
            )
            for template, (covered, start, end, _) in sorted(
                selected, key=lambda pair: (pair[1].start, pair[0])
            )
        ]


def _chain_matches(matches: Iterable[_MatchChain]) -> list[_MatchChain]:
    """For each match against a template, return the highest-coverage chain that ends with it."""
    chains: list[_MatchChain] = []
    active_chains: list[_MatchChain] = []
    for match in sorted(matches, key=lambda match: match.start):
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= MAX_GAP_WORDS
        ]
        best_chain = match
        for chain in active_chains:
            added_words = min(
                match.covered,
                match.end - chain.end,
                match.template_end - chain.template_end,
            )
            template_gap = match.template_end - match.covered - chain.template_end
            if added_words > 0 and template_gap <= MAX_GAP_WORDS:
                best_chain = max(
                    best_chain,
                    match._replace(
                        covered=chain.covered + added_words, start=chain.start
                    ),
                )
        active_chains.append(best_chain)
        chains.append(best_chain)
    return chains


def _hash_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(pc.ascii_lower(strings))
    data = texts.data
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    starts, ends, offsets = texts.runs(is_letter | is_digit | (data >= 0x80))
    return texts.hashes(starts, ends), offsets
