from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from playmart.llm import mixing, queries
from playmart.llm.mixing import MixConfig, apply_mix, named_weights, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, tokenize_words
from tests.support import to_multiset


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds the three-epoch cap."""
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def assert_meets_targets(
    rows: list, budget: float = 1.0, weights: dict | None = None
) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = weights or dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in compute_expected_targets(sizes, weights, budget).items():
        source_rows = by_source[source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert all(row.taken == row.copies * row.size for row in source_rows) and max(
            copies
        ) <= min(3, min(copies) + 1)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 20 + ["B", "a", "é", "😀", "～", None]
    rows = [
        (doc_id, "w " * rng.randrange(40), rng.choice(sources))
        for doc_id in range(3000)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (5000, "w " * 30, "A"),
        (5001, None, "wordless"),
    ]
    return [*rows, (5002, "twice", "hot"), (5002, "twice", "hot")]


def test_samples_meet_budgets_and_stay_nested_under_repeated_boundary_refinement(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    budgets = [0, 0.1, 1, 2.5, 9]
    planned = plan_mix(
        make_documents_df(spark, make_skewed_rows()), queries.TRAINING_MIX, budgets
    ).collect()
    sizes = Counter(
        (doc_id, len(tokenize_words(text))) for doc_id, text, _ in make_skewed_rows()
    )
    previous_sample = Counter()
    for budget in budgets:
        budget_rows = [row for row in planned if row.budget == budget]
        assert Counter((row.doc_id, row.size) for row in budget_rows) == sizes
        assert_meets_targets(budget_rows, budget)
        sample = Counter(
            (row.doc_id, row.size) for row in budget_rows for _ in range(row.copies)
        )
        assert previous_sample <= sample
        previous_sample = sample


def test_apply_mix_emits_planned_copies_of_each_row(spark):
    docs = make_documents_df(
        spark, [*make_skewed_rows(), (6000, "long " * 300_000, "a")]
    )
    config = MixConfig(named_weights({"hot": 1, None: 3, "a": 0.5, "absent": 7}))
    planned = plan_mix(docs, config).collect()
    assert_meets_targets(
        planned,
        weights={row.source: 0 for row in planned} | {"hot": 1, None: 3, "a": 0.5},
    )
    mixed = apply_mix(docs.repartition(5), config)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in planned for _ in range(row.copies)
    )
    assert to_multiset(mixed.select("doc_id", "source")) == expected


def test_sample_corpus_mix_meets_targets(spark, sample_dir, sample_texts):
    planned = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in planned} == {
        doc_id: len(tokenize_words(t)) for doc_id, t in sample_texts.items()
    }
    assert_meets_targets(planned)
