"""A byte-pair encoding (BPE) vocabulary, compiled to encode text without replaying merges.

A token sequence is the encoding of its own bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes yields the same two tokens. The encoding of a prefix therefore has a unique last token: the one that
ends at that position and is compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterable
from functools import cache, cached_property

from playmart.llm.pieces import PreTokenizer

NUM_BYTE_VALUES = 256
# A symbol is a byte value, offset by NUM_BYTE_VALUES if the vocabulary marks word ends and the byte ends a word.
NUM_SYMBOLS = 2 * NUM_BYTE_VALUES
NO_TOKEN = -1
MAX_CACHE_ENTRIES = 400_000

# Bytes that map to their own code point in a byte-level tokenizer file. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(NUM_BYTE_VALUES + index): byte
    for index, byte in enumerate(
        sorted(set(range(NUM_BYTE_VALUES)) - set(_PRINTABLE_BYTES))
    )
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load and compile a ``tokenizers`` file. Executors receive the result by broadcast and don't need the file."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


class BoundedCache(dict):
    """A memoization cache for a single-argument function, cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, with an automaton that matches tokens ending at any position."""

    def __init__(self, config: dict):
        model = config["model"]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE models are supported, not {model['type']} with {unsupported}"
            )
        self.splitter = PreTokenizer.of(config)
        self.decoder: str | None = config["decoder"] and config["decoder"]["type"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        token_ids: dict[str, int] = model["vocab"]
        self.names = {
            token: name for name, token in (token_ids | self.splitter.specials).items()
        }
        self.size = max(self.names) + 1

        token_symbols = {
            token_ids[char]: (byte,) for char, byte in CHAR_TO_BYTE.items()
        }
        if self.word_end:
            token_symbols |= {
                token_ids[char + self.word_end]: (NUM_BYTE_VALUES + byte,)
                for char, byte in CHAR_TO_BYTE.items()
            }
        self._merged: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        max_token_id = max(token_symbols)
        for merge in model["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                token_ids[parts[0]],
                token_ids[parts[1]],
                token_ids["".join(parts)],
            )
            if token <= max_token_id:
                raise ValueError("token ids must follow the order of the merges")
            # If the two parts can never be adjacent, the merged token is unreachable.
            if (
                left in token_symbols
                and right in token_symbols
                and self._test_pair(left * self.size + right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
            self._merged[left * self.size + right] = max_token_id = token
            self._halves[token] = left, right
        self.lengths = [len(token_symbols.get(token, ())) for token in range(self.size)]
        self._build_automaton(token_symbols)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, BoundedCache)
        }

    @cached_property
    def compatible(self) -> BoundedCache:
        """Cache of whether token ``right`` can follow token ``left``, keyed by ``left * size + right``."""
        return BoundedCache(self._test_pair)

    @cached_property
    def moves(self) -> BoundedCache:
        """Cache from ``state * NUM_SYMBOLS + symbol`` to the next state: the longest suffix that is a token prefix."""
        return BoundedCache(self._follow)

    def last_tokens(self, symbols: Iterable[int]) -> tuple[list[int], int]:
        """Return the last token in the encoding of each prefix of a pre-token, and the automaton's final state."""
        transitions = self.moves
        compatible = self.compatible
        lengths = self.lengths
        size = self.size
        last_token_ids: list[int] = []
        state = 0
        for position, symbol in enumerate(symbols):
            state = transitions[state * NUM_SYMBOLS + symbol]
            token = self.longest[state]
            while (
                lengths[token] <= position
                and not compatible[last_token_ids[-lengths[token]] * size + token]
            ):
                token = self.shorter[token]
            last_token_ids.append(token)
        return last_token_ids, state

    def token_ends(self, last_token_ids: list[int], length: int) -> list[int]:
        """Follow the back-pointers from a prefix and return its token end positions in reverse order."""
        ends = []
        while length:
            ends.append(length)
            length -= self.lengths[last_token_ids[length - 1]]
        return ends

    def _test_pair(self, pair_key: int) -> bool:
        """Undo both tokens' merges in reverse order, and check that no merge across their boundary takes priority."""
        left, right = divmod(pair_key, self.size)
        rank_limit = self.size
        while self._merged.get(left * self.size + right, rank_limit) >= rank_limit:
            if max(left, right) not in self._halves:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so one across the boundary takes priority over this one.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _follow(self, transition_key: int) -> int:
        state, symbol = divmod(transition_key, NUM_SYMBOLS)
        while state * NUM_SYMBOLS + symbol not in self._edges:
            state = self.suffix[state]
        return self._edges[state * NUM_SYMBOLS + symbol]

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build an Aho-Corasick automaton: a token trie linking each state to its longest proper suffix in the trie.

        ``longest`` maps a state to the longest token ending there, and ``shorter`` maps a token to its longest proper
        suffix that is also a token. Together they enumerate all tokens ending at a position.
        """
        children: list[dict[int, int]] = [{}]
        token_by_state = {}
        for token, symbols in token_symbols.items():
            state = 0
            for symbol in symbols:
                state = children[state].setdefault(symbol, len(children))
                if state == len(children):
                    children.append({})
            token_by_state[state] = token
        self._edges = {
            src * NUM_SYMBOLS + symbol: dst
            for src, edges in enumerate(children)
            for symbol, dst in edges.items()
        }
        self.can_grow = [bool(edges) for edges in children]
        self.suffix, self.depth = [0] * len(children), [0] * len(children)
        self.longest, self.shorter = [NO_TOKEN] * len(children), [NO_TOKEN] * self.size
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, state in children[parent].items():
                self.suffix[state] = (
                    self._follow(self.suffix[parent] * NUM_SYMBOLS + symbol)
                    if parent
                    else 0
                )
                self.depth[state] = self.depth[parent] + 1
                self.longest[state] = token_by_state.get(
                    state, self.longest[self.suffix[state]]
                )
                if state in token_by_state:
                    self.shorter[token_by_state[state]] = self.longest[
                        self.suffix[state]
                    ]
                queue.append(state)
