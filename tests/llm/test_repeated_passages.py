from __future__ import annotations

import random
import re
from bisect import bisect
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.repeated_passages import SpanRule, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    tokenize_words,
)
from tests.support import to_multiset

SENTENCE_PATTERN = re.compile(
    r"""\s*(?=\S).*?(?:[.!?]["')\]]?(?=\s)|[。！？]|\S(?=[^\S\n]*(?:\n|\Z)))""",
    re.ASCII,
)
WORD_PATTERN = re.compile(r"\s*(\S+)", re.ASCII)


def extract_spans(text: str, rule: SpanRule) -> list[tuple[int, int]]:
    """Return the character range of each candidate span, including its leading whitespace."""
    sentences = list(SENTENCE_PATTERN.finditer(text))
    words = list(WORD_PATTERN.finditer(text))
    sentence_spans = {}
    for first, first_sentence in enumerate(sentences):
        for last in range(first, len(sentences)):
            n_bytes = len(
                "".join(
                    tokenize_words(text[first_sentence.start() : sentences[last].end()])
                ).encode()
            )
            if n_bytes >= (
                rule.min_bytes
                if last - first + 1 >= rule.sentences
                else rule.ample_bytes
            ):
                sentence_spans[first_sentence.start()] = sentences[last].end()
                break
    spans = set(sentence_spans.items())
    starts = list(sentence_spans)
    for first in range(len(words) - rule.passage_words + 1):
        start, end = words[first].start(), words[first + rule.passage_words - 1].end()
        if not any(
            sentence_spans[span_start] < end
            for span_start in starts[bisect(starts, start) : bisect(starts, end)]
        ):
            candidates = range(
                first, first + rule.passage_words - rule.quoted_words + 1
            )
            longest = max(candidates, key=lambda i: len(words[i][1].encode()))
            spans.add(
                (words[longest].start(), words[longest + rule.quoted_words - 1].end())
            )
    return sorted(spans)


def brute_force_dedup(rows: list[tuple], rule: SpanRule = SpanRule()) -> Counter:
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows):
        text, removed = text or "", set()
        for start, end in extract_spans(text, rule):
            span = "".join(tokenize_words(text[start:end]))
            removed.update(range(start, end) if span in seen else ())
            seen.add(span)
        deduplicated = "".join(
            char for pos, char in enumerate(text) if pos not in removed
        )
        result[
            doc_id, deduplicated, len(text.encode()) - len(deduplicated.encode())
        ] += 1
    return result


def test_keeps_only_first_occurrence_of_passage(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 6)
    long_sentence = " ".join(generate_words(rng, 55))
    a, b, c, d, e = (generate_prose(rng, 4) for _ in range(5))
    rows = [
        (1, f"{a} {passage}\n{long_sentence}"),
        (2, f"é{b} {passage.upper().replace('. ', '.\n')} {c}"),
        (3, f"{long_sentence}\nThank you. Good bye. See you."),
        (4, f"{d}\nThank you. Good bye. See you."),
        (4, f"{d}\nThank you. Good bye. See you."),
        (5, f"{e} {e}"),
        (None, passage),
    ]
    expected = [
        rows[0],
        (2, f"é{b} {c}"),
        (3, "\nThank you. Good bye. See you."),
        *rows[3:5],
        (5, e),
        (None, ""),
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    start = len(f"é{b}".encode())
    assert [list(map(tuple, row.removed)) for row in actual if row.doc_id == 2] == [
        [(start, start + 1 + len(passage))]
    ]


def test_detects_repeated_passage_regardless_of_sentence_boundaries(spark):
    rng, rows, passages = random.Random(3), [], {}
    for base_id in range(0, 900, 3):
        period_rate = rng.choice([0, 0.02, 0.05, 0.2])
        words = [
            word + "." * (rng.random() < period_rate)
            for word in generate_words(rng, rng.randint(50, 60))
        ]
        passages[base_id + 1] = " ".join(words)
        for doc_id, excerpt in enumerate([words, words, words[:8]], base_id):
            prefix, suffix = (generate_words(rng, rng.randrange(40)) for _ in range(2))
            rows.append(
                (
                    doc_id,
                    " ".join([*prefix, f"<{doc_id}", *excerpt, f"{doc_id}>", *suffix]),
                )
            )
    texts = dict(rows)
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in actual if row.text != texts[row.doc_id]} == set(
        passages
    )
    for row in actual:
        assert all(
            texts[row.doc_id][start:end].strip() in passages[row.doc_id]
            for start, end in row.removed
        )


@pytest.mark.parametrize("texts", [[], [None], ["", " \n"], ["few words"]])
def test_removes_nothing_when_input_has_no_spans(spark, texts):
    result = remove_repeated_passages(make_documents_df(spark, enumerate(texts))).drop(
        "removed"
    )
    assert to_multiset(result) == Counter(
        (doc_id, text or "", 0) for doc_id, text in enumerate(texts)
    )


@pytest.mark.parametrize("words", [{}, {"passage_words": 5, "quoted_words": 3}])
def test_random_and_edge_case_texts_match_brute_force(spark, words):
    rng = random.Random(2)
    rule = SpanRule(sentences=3, min_bytes=9, ample_bytes=20, **words)
    fragments = [
        "Ab.",
        "ab",
        "c!",
        "é?",
        '"',
        ")",
        "。",
        "3.5",
        " ",
        " ",
        " ",
        "\n",
        " \n\t",
        "one long-winded sentence",
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(rng, 40) * 400]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    rows = list(enumerate(texts))
    assert to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows), rule).drop("removed")
    ) == brute_force_dedup(rows, rule)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_multiset(
        queries.repeated_passages(spark, sample_dir).drop("removed")
    ) == brute_force_dedup(list(sample_texts.items()))
