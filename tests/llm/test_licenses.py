from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from playmart.llm.licenses import LicenseScanner, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    generate_prose,
)

SCANNER = LicenseScanner(LICENSE_NAMES, LICENSE_NOTICES, 0.6)
MIT_WORDS = (
    next(text for text, label in LICENSE_NOTICES.items() if label == "mit")
    .replace("/", " ")
    .split()
)


def scan_notices(text: str) -> list[dict]:
    return [
        finding
        for finding in SCANNER.scan(pa.array([text]))[0].as_py()["findings"]
        if not finding["is_name"]
    ]


def scan_license_names(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in phrases
        if words[i : i + len(name)] == name
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=8), min_size=1, max_size=4),
    st.text("abcd", max_size=14),
)
def test_suffix_automaton_matches_brute_force_search(templates, text):
    automaton = SuffixAutomaton(template.encode() for template in templates)
    state = 0
    match_length = 0
    for end, token in enumerate(text.encode(), 1):
        state, match_length = automaton.advance(state, match_length, token)
        expected = {
            (template_id, stop): length
            for template_id, template in enumerate(templates)
            for stop in range(len(template) + 1)
            for length in range(1, min(stop, end) + 1)
            if template[stop - length : stop] == text[end - length : end]
        }
        assert (automaton.matches(state, match_length, 1), match_length) == (
            expected,
            max(expected.values(), default=0),
        )


@pytest.mark.parametrize(
    ("notice", "label"), LICENSE_NOTICES.items(), ids=LICENSE_NOTICES.values()
)
def test_distinguishes_each_notice_from_similar_licenses(notice, label):
    findings = scan_notices(f"Three words before. {notice.upper()} And some after.")
    assert [
        (finding["label"], finding["start"], finding["coverage"])
        for finding in findings
    ] == [(label, 3, 1.0)]


def test_detects_edited_notice_but_not_reordered_or_distant_fragments():
    # Deliberately substitute, insert and delete words in the notice.
    edited = [
        *MIT_WORDS[:20],
        "changed",
        *MIT_WORDS[21:40],
        "two",
        "added",
        *MIT_WORDS[40:60],
        *MIT_WORDS[65:],
    ]
    first, second = scan_notices(" ".join(edited * 2))
    assert (first["label"], first["start"], first["end"], second["start"]) == (
        "mit",
        0,
        len(edited),
        len(edited),
    )
    assert first["coverage"] == pytest.approx(1 - 6 / len(MIT_WORDS))
    fragments = [" ".join(MIT_WORDS[start : start + 33]) for start in (0, 33, 66)]
    assert (
        scan_notices(" ".join(reversed(fragments)))
        == scan_notices((" filler" * 30 + " ").join(fragments))
        == []
    )


def test_license_names_match_brute_force_on_edge_cases_and_sample_corpus(
    spark, sample_texts, tmp_path
):
    rng = random.Random(1)
    vocabulary = [
        "GNU",
        "general",
        "Public",
        "LICENSE",
        "license",
        "mit",
        "apache",
        "cc",
        "cc",
        "by",
        "é",
        "2",
        "the",
    ]
    random_texts = [
        "".join(word + rng.choice(" \n-_é") for word in rng.choices(vocabulary, k=25))
        for _ in range(300)
    ]
    boundary_texts = [
        "cc",
        "by",
        "gnu general public license gnu general public",
        generate_prose(rng, 30) * 500 + " MIT License",
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, *boundary_texts, *sample_texts.values()]
        )
    ) | {None: "cc by"}
    make_documents_df(spark, [*texts.items(), (3, texts[3])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.license_scan(spark, str(tmp_path)).collect()
    assert len(actual) == len(texts) + 1
    for row in actual:
        assert tuple(row[1:6]) == scan_license_names(texts[row.doc_id])
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0
    assert {"cc-by,cc-by-nc", "all-rights-reserved"} & {row.labels for row in actual}
