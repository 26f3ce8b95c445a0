"""Exact Jaccard self-join on word shingles, and near-duplicate grouping by connected components.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Shingles are sorted
by ascending frequency, sets are joined on their prefix shingles, the length, positional and suffix filters prune
the candidates, and each remaining pair is verified once on its full sets. Shingles are compared by 64-bit hashes.

Identical sets are deduplicated before the join, so copies add no join cost. Duplicate rows and rows with a null ID
are compared like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from playmart.llm.batches import SLICE_BYTES, bounded_slices, map_texts
from playmart.llm.shingles import (
    SimilarityConfig,
    compute_isolated_set_sizes,
    compute_shingle_sets,
)
from playmart.llm.spans import to_list_array
from playmart.llm.tables import (
    ROW_KEY,
    filter_by_keys,
    apply_keep_flags,
    join_details,
    broadcast_if_small,
    select_keyed_texts,
    settle,
)
from playmart.operators.components import find_component_roots
from playmart.operators.skew import repartition_by_keys
from playmart.sources.scratch import scratch_scope

SUFFIX_PARTS = 8
TILE_POSTINGS = 128
# A posting list is skewed if the postings outside its most frequent component fill more tiles than this.
CROWDED_TILES = 4
# Leaders are resampled as long as each round shrinks the skewed lists below this fraction of their previous size.
LEAST_THINNING = 0.95

_PARTS = [f"part_{i}" for i in range(SUFFIX_PARTS)]
# Columns of a prefix shingle's posting. ``rest`` is the suffix length including this shingle; the parts sum to it.
_POSTING = ["set_id", "size", "rest", *_PARTS]


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest ID).

    A text without words matches nothing. ``component_id`` is null if all documents in the component have null IDs.
    """
    with scratch_scope():
        tables = _JaccardJoinTables.of(docs, similarity)
        isolated = tables.isolated.withColumn("component_id", col("doc_id"))
        return settle(
            isolated.unionByName(tables.grouped_members().drop("text_hash")),
            outlive_scope=True,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest ID per group, with all its columns. Texts without words are always kept."""
    with scratch_scope():
        members = (
            _JaccardJoinTables.of(docs, similarity)
            .labelled_members()
            .filter("n_shingles > 0")
        )
        sort_key = struct(isnull("doc_id"), *ROW_KEY)
        min_keys = members.groupBy("label").agg(F.min(sort_key).alias("first"))
        keep_flags = join_details(members, min_keys, ["label"]).select(
            *ROW_KEY, (sort_key == col("first")).alias("kept")
        )
        keep_flags = settle(keep_flags, outlive_scope=True)
    return apply_keep_flags(docs, keep_flags)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns the edges (``left_id``, ``right_id``, ``jaccard``) and the membership of every document (``doc_id``,
    ``class_id``). A class contains all documents with the same set and is identified by their smallest ID. The edge
    count of a near-duplicate group is quadratic in its size; ``find_near_duplicate_groups`` needs only a few edges.
    """
    with scratch_scope():
        tables = _JaccardJoinTables.of(docs, similarity)
        classes = tables.members.groupBy("set_id").agg(
            F.min("doc_id").alias("class_id")
        )
        posting_lists = tables.open_lists(tables.postings)
        edges = tables.verify(settle(tables.pairs_across(posting_lists)))
        for side in ("low", "high"):
            edges = join_details(edges, classes.toDF(side, f"{side}_id"), [side])
        id_exprs = (
            "least(low_id, high_id) AS left_id",
            "greatest(low_id, high_id) AS right_id",
        )
        members = join_details(tables.members, classes, ["set_id"])
        membership = members.selectExpr(
            "doc_id", "if(n_shingles > 0, class_id, doc_id) AS class_id"
        )
        membership = membership.union(tables.isolated.select("doc_id", "doc_id"))
        return settle(
            edges.selectExpr(*id_exprs, "jaccard"), outlive_scope=True
        ), settle(membership, outlive_scope=True)


@dataclass(frozen=True)
class _JaccardJoinTables:
    """Materialized intermediate tables for one Jaccard join."""

    similarity: SimilarityConfig
    isolated: DataFrame
    """``doc_id`` and ``n_shingles`` of the documents that the prefilter excluded from the join."""
    members: DataFrame
    """``ROW_KEY``, ``n_shingles`` and ``set_id`` of all other documents."""
    sets: DataFrame
    """The ``shingles`` of each ``set_id``."""
    postings: DataFrame
    """One row per shared ``shingle`` in each distinct set's prefix. ``label`` is initialized to ``set_id``."""

    @classmethod
    def of(cls, docs: DataFrame, similarity: SimilarityConfig) -> _JaccardJoinTables:
        docs = select_keyed_texts(docs)
        isolated_sizes = settle(compute_isolated_set_sizes(docs, similarity))
        candidate_docs = filter_by_keys(
            docs,
            [docs["doc_id"]],
            isolated_sizes.filter("n_shingles IS NULL").select("doc_id"),
        )
        set_schema = "n_shingles long, digest binary, shingles array<long>"
        doc_sets = map_texts(
            candidate_docs,
            lambda texts: _describe_sets(texts, similarity.width),
            set_schema,
        )
        doc_sets = settle(doc_sets.withColumn("row_no", monotonically_increasing_id()))
        classes = settle(
            doc_sets.groupBy("digest").agg(F.min("row_no").alias("set_id"))
        )
        members = join_details(
            doc_sets.select(*ROW_KEY, "n_shingles", "digest"), classes, ["digest"]
        ).drop("digest")
        sets = doc_sets.select(col("row_no").alias("set_id"), "shingles")
        postings = settle(
            _build_prefix_postings(
                filter_by_keys(sets, [sets["set_id"]], classes.select("set_id")),
                similarity,
            )
        )
        labelled_postings = postings.withColumn("label", col("set_id"))
        return cls(
            similarity,
            isolated_sizes.filter("n_shingles IS NOT NULL"),
            members,
            sets,
            labelled_postings,
        )

    def grouped_members(self) -> DataFrame:
        members = self.labelled_members()
        min_ids = members.groupBy("label").agg(F.min("doc_id").alias("smallest"))
        component_id = expr("if(n_shingles > 0, smallest, doc_id) AS component_id")
        return join_details(members, min_ids, ["label"]).select(
            *ROW_KEY, "n_shingles", component_id
        )

    def labelled_members(self) -> DataFrame:
        """Return the members with a ``label`` identifying their connected component.

        Each set is first compared with one leader per prefix shingle, which connects even a huge group of near
        duplicates in linear time. Leaders of skewed posting lists are resampled as long as that shrinks the lists.
        The full join then runs only between sets in different components, since no other edge can change them.
        """
        # The set where a shingle ranks earliest in frequency order is the likeliest centre of the sets containing it.
        seen_pairs = settle(self.pairs_with_leaders(self.postings, expr("size - rest")))
        roots = find_component_roots(self.verify(seen_pairs).select("high", "low"))
        n_skewed = math.inf
        for iteration in count():
            posting_lists = self.open_lists(
                _with_component_root(self.postings, "set_id", roots)
            )
            skewed_lists = posting_lists.filter(col("a_tiles") > CROWDED_TILES)
            prev_n_skewed = n_skewed
            n_skewed = skewed_lists.filter("label != main_label").count()
            is_last = not 0 < n_skewed < LEAST_THINNING * prev_n_skewed
            random_rank = xxhash64("set_id", lit(iteration))
            pairs = (
                self.pairs_across(posting_lists)
                if is_last
                else self.pairs_with_leaders(skewed_lists, random_rank)
            )
            pairs = settle(pairs.join(seen_pairs, ["low", "high"], "left_anti"))
            seen_pairs = seen_pairs.union(pairs)
            roots = _merge_components(roots, self.verify(pairs))
            if is_last:
                return _with_component_root(self.members, "set_id", roots)

    def pairs_with_leaders(self, postings: DataFrame, rank: Column) -> DataFrame:
        """Pair each shingle's leader (its lowest-``rank`` posting) with its postings that have a different ``label``."""
        ranked_posting = struct(rank.alias("rank"), *_POSTING, "label")
        leaders = postings.groupBy("shingle").agg(
            F.min(ranked_posting).alias("b"), F.count("*").alias("sets")
        )
        probes = postings.select("shingle", struct(*_POSTING, "label").alias("a"))
        return self._candidates(
            join_details(probes, leaders.filter("sets > 1"), ["shingle"]).filter(
                "a.label != b.label"
            )
        )

    def open_lists(self, postings: DataFrame) -> DataFrame:
        """Materialize the postings that could still match one with the same shingle and a different ``label``.

        Each row includes its list's most frequent label and the tile counts excluding and including that label.
        """
        label_stats = postings.groupBy("shingle", "label").agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.max("rest").alias("rest"),
        )
        list_stats = label_stats.groupBy("shingle").agg(
            F.max(struct("sets", "label"))["label"].alias("main_label"),
            ceil((F.sum("sets") - F.max("sets")) / TILE_POSTINGS).alias("a_tiles"),
            ceil(F.sum("sets") / TILE_POSTINGS).alias("b_tiles"),
            F.min("size").alias("least_size"),
            F.max("rest").alias("most_rest"),
        )
        could_match = self._suffices("least(rest, most_rest)", "size + least_size")
        return settle(
            join_details(
                postings, list_stats.filter("a_tiles > 0"), ["shingle"]
            ).filter(could_match)
        )

    def pairs_across(self, posting_lists: DataFrame) -> DataFrame:
        """Generate candidate pairs from postings in the same list that differ in ``label``.

        Postings with the most frequent label appear on only one side of the join, so they never join each other.
        Long lists are salted into tiles on both sides to bound the work a task does for any one list.
        """

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.select(
                "shingle",
                pmod(xxhash64("set_id"), f"{side}_tiles").alias(f"{side}_tile"),
                expr(
                    f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile"
                ),
                struct(*_POSTING, "label", expr("label = main_label AS is_main")).alias(
                    side
                ),
            )

        join_keys = ["shingle", "a_tile", "b_tile"]
        joined = repartition_by_keys(
            assign_tiles(posting_lists.filter("label != main_label"), "a", "b"),
            *join_keys,
        ).join(assign_tiles(posting_lists, "b", "a"), join_keys)
        return self._candidates(joined.filter("b.is_main OR a.label < b.label"))

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized candidate pairs by the similarity threshold and add their ``jaccard`` index."""
        joined = pairs
        for side in ("low", "high"):
            candidate_sets = filter_by_keys(
                self.sets, [self.sets["set_id"]], pairs.select(side)
            )
            joined = join_details(
                joined, candidate_sets.toDF(side, f"{side}_set"), [side]
            )
        # Wrapping the intersection in a generator stops the optimizer from recomputing it at every reference.
        overlaps = joined.selectExpr(
            "low",
            "high",
            "size(low_set) + size(high_set) AS sizes",
            "explode(array(size(array_intersect(low_set, high_set)))) AS overlap",
        )
        similar_pairs = overlaps.filter(self._suffices("overlap", "sizes"))
        return similar_pairs.selectExpr(
            "low", "high", "overlap / (sizes - overlap) AS jaccard"
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct set pairs whose postings ``a`` and ``b`` pass the length, positional and suffix filters.

        The bounds hold when two sets join on their first common shingle, and that one match is enough. The suffix
        filter hash-partitions both suffixes the same way; each partition's overlap is bounded by its smaller side.
        """
        length_filter = expr(
            f"100 * least(a.size, b.size) >= {self.similarity.percent} * greatest(a.size, b.size)"
        )
        positional_filter = self._suffices("least(a.rest, b.rest)", "a.size + b.size")
        suffix_filter = self._suffices(
            " + ".join(f"least(a.{part}, b.{part})" for part in _PARTS),
            "a.size + b.size",
        )
        candidates = posting_pairs.filter(
            length_filter & positional_filter & suffix_filter
        )
        return candidates.selectExpr(
            "least(a.set_id, b.set_id) AS low", "greatest(a.set_id, b.set_id) AS high"
        ).distinct()

    def _suffices(self, overlap: str, total_size: str) -> Column:
        """Check whether ``overlap`` meets the similarity threshold for two sets whose sizes sum to ``total_size``."""
        return expr(
            f"{100 + self.similarity.percent}L * ({overlap}) >= {self.similarity.percent}L * ({total_size})"
        )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges``, mapping each ``high`` node to its component's smallest node, ``low``."""
    edges = _with_component_root(
        _with_component_root(edges, "high", roots, "high"), "low", roots, "low"
    )
    merged = find_component_roots(
        edges.selectExpr("greatest(high, low) AS high", "least(high, low) AS low")
    )
    return settle(_with_component_root(roots, "low", merged, "low").unionByName(merged))


def _with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, name: str = "label"
) -> DataFrame:
    """Set the column ``name`` to the component root of ``node_col``. A node without edges is its own root."""
    roots = broadcast_if_small(
        roots.select(col("high").alias(node_col), col("low").alias("root")),
        roots.count(),
    )
    return (
        join_details(df, roots, [node_col], "left")
        .withColumn(name, coalesce("root", node_col))
        .drop("root")
    )


def _describe_sets(texts: pa.Array, width: int) -> list[pa.Array]:
    shingles, offsets = compute_shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return [
        pa.array(np.diff(offsets)),
        pa.array(digests, pa.binary()),
        to_list_array(shingles.view(np.int64), offsets),
    ]


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count shingle frequencies across sets and emit a posting per shared shingle in each set's rarest-first prefix."""
    exploded = sets.select(
        "set_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared = join_details(exploded, frequencies, ["shingle"]).repartition("set_id")
    shared_by_set = shared.groupBy("set_id", "size").agg(
        collect_list(struct("frequency", "shingle")).alias("shared")
    )
    column_names = ["shingle", *_POSTING]

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["shared"].offsets.to_numpy()
            frequency, shingle = (
                field.to_numpy() for field in batch["shared"].values.flatten()
            )
            rows = list(
                zip(
                    batch["set_id"].to_pylist(),
                    batch["size"].to_pylist(),
                    offsets,
                    offsets[1:],
                )
            )
            for row_slice in bounded_slices(np.diff(offsets), SLICE_BYTES // 4):
                postings = [
                    _build_set_postings(
                        set_id,
                        size,
                        shingle[start:end],
                        frequency[start:end],
                        similarity,
                    )
                    for set_id, size, start, end in rows[row_slice]
                ]
                yield pa.record_batch(list(np.hstack(postings)), names=column_names)

    candidate_sets = shared_by_set.filter(
        f"100L * size(shared) >= {similarity.percent}L * size"
    )
    return candidate_sets.mapInArrow(
        generate_postings, ", ".join(f"{name} long" for name in column_names)
    )


def _build_set_postings(
    set_id: int,
    size: int,
    shared: np.ndarray,
    frequency: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Build one set's postings, with one array row per output column. Unshared shingles sort first in the prefix."""
    sorted_shingles = shared[np.lexsort((shared, frequency))]
    n_postings = similarity.prefix_length(size) - (size - len(shared))
    in_part = sorted_shingles % SUFFIX_PARTS == np.arange(SUFFIX_PARTS)[:, None]
    part_counts = (
        in_part[:, n_postings:].sum(axis=1, keepdims=True)
        + np.cumsum(in_part[:, n_postings - 1 :: -1], axis=1)[:, ::-1]
    )
    return np.vstack(
        [
            sorted_shingles[:n_postings],
            np.full(n_postings, set_id),
            np.full(n_postings, size),
            part_counts.sum(axis=0),
            part_counts,
        ]
    )
