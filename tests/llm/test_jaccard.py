from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from playmart.llm import jaccard, queries
from playmart.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from playmart.llm.shingles import SimilarityConfig, compute_isolated_set_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    tokenize_words,
)
from tests.support import assert_matches_sql, to_multiset, collect_tuples


def make_shingles(text: str | None, width: int = 5) -> frozenset:
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 75
) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(
    rows: list[tuple], config: SimilarityConfig = SimilarityConfig()
) -> Counter:
    shingle_sets = [make_shingles(text, config.width) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if labels[left] != labels[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], config.percent
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    labeled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    member_ids = [
        [doc_id for doc_id, label in labeled_ids if label == row_label]
        for row_label in labels
    ]
    return Counter(
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    )


def generate_near_duplicates(
    rng: random.Random,
    n_clusters: int,
    n_variants: int,
    max_base_words: int,
    vocabulary: list[str],
) -> list[str]:
    """Generate clusters of texts by making small edits to earlier ones, so many pairs fall near any threshold."""
    texts = []
    for _ in range(n_clusters):
        cluster = [rng.choices(vocabulary, k=rng.randint(1, max_base_words))]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_on_edge_cases_and_threshold_boundaries(spark):
    rng = random.Random(1)
    words = generate_words(rng, 400)
    long_doc_words = generate_words(rng, 200_000)
    at_threshold = [" ".join(words[:79]), " ".join(words[:104])]
    below_threshold = [" ".join(words[200:278]), " ".join(words[200:304])]
    chain = [" ".join(long_doc_words[start : start + 60]) for start in range(0, 200, 7)]
    short_texts = ["one two", "ONE\n two", "two one", "one two three", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
        *generate_near_duplicates(rng, 12, 12, 60, words[:40]),
    ]
    rng.shuffle(texts)
    unrelated = [" ".join(generate_words(rng, 20)) for _ in range(4)]
    rows = [
        *enumerate(texts, -5),
        (900, unrelated[0]),
        (900, unrelated[0]),
        (901, unrelated[1]),
        (901, chain[3]),
    ]
    rows += [
        (None, unrelated[2]),
        (None, unrelated[3]),
        (None, chain[0]),
        (None, None),
        (2**63 - 1, chain[1]),
    ]
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_join_finds_all_pairs_when_posting_lists_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 4)
    config = SimilarityConfig(2, 60)
    rows = list(
        enumerate(
            generate_near_duplicates(random.Random(2), 10, 14, 14, list("abcdef"))
        )
    )
    shingle_sets = {doc_id: make_shingles(text, config.width) for doc_id, text in rows}
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    canonical_ids = {
        doc_id: min_id_by_set.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    expected = {
        (left, right): len(shingle_sets[left] & shingle_sets[right])
        / len(shingle_sets[left] | shingle_sets[right])
        for left, right in combinations(sorted(set(canonical_ids.values())), 2)
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], config.percent
        )
    }
    edges, membership = jaccard_join(make_documents_df(spark, rows), config)
    assert sorted(collect_tuples(edges)) == [
        (*pair, pytest.approx(similarity)) for pair, similarity in expected.items()
    ]
    assert sorted(collect_tuples(membership)) == sorted(canonical_ids.items())
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows), config)
    ) == brute_force_groups(rows, config)


@pytest.fixture
def verified(monkeypatch) -> list[tuple]:
    """Record the candidate pairs whose shingle sets are fully compared during a test."""
    recorded_pairs = []
    verify = jaccard._JaccardJoinTables.verify

    def verify_spy(tables, pairs):
        recorded_pairs.extend(collect_tuples(pairs))
        return verify(tables, pairs)

    monkeypatch.setattr(jaccard._JaccardJoinTables, "verify", verify_spy)
    return recorded_pairs


def test_group_without_central_document_is_connected_via_multiple_leaders(
    spark, monkeypatch, verified
):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 8)
    rng = random.Random(5)
    config = SimilarityConfig(width=1)
    words = generate_words(rng, 48)
    rows = [(doc_id, " ".join(rng.sample(words, 40))) for doc_id in range(400)]
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows), config)
    ) == brute_force_groups(rows, config)
    assert len(set(verified)) == len(verified) < 400**2 / 8


def test_large_group_deduplicates_to_one_row_with_linear_comparison_count(
    spark, verified
):
    rng = random.Random(3)
    words = generate_words(rng, 150)
    near_duplicates = [
        (n, " ".join([*words[: n % 150], f"x{n}", *words[n % 150 :]]))
        for n in range(600)
    ]
    others = [
        (700, "alone here"),
        (700, "alone here"),
        (None, "no id"),
        (701, None),
        (702, ""),
    ]
    docs = make_documents_df(
        spark, [*near_duplicates, (None, near_duplicates[5][1]), *others]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(
        [near_duplicates[0], *others[1:]]
    )
    assert len(set(verified)) == len(verified) < 12 * len(near_duplicates)


def test_prefix_filter_prunes_only_documents_with_unshared_prefix(spark):
    words = generate_words(random.Random(4), 300)
    rows = [
        (1, words[:104]),
        (2, words[:79]),
        (3, words[150:254]),
        (4, words[150:228]),
        (5, []),
    ]
    result = compute_isolated_set_sizes(
        make_documents_df(
            spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
        ),
        SimilarityConfig(),
    )
    assert dict(collect_tuples(result)) == {1: None, 2: None, 3: 100, 4: None, 5: None}


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries.NEAR_DUPLICATES_SQL,
        sample_dir,
    )
