"""Co-listening analysis: track similarity, frequent itemsets and user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from playmart.operators.cooccurrence import Cooccurrence
from playmart.operators.ordered import (
    detect_hot_groups,
    with_lookback_columns,
    sum_before,
)
from playmart.operators.plays import filter_play_events, get_started_tracks
from playmart.operators.skew import salted_join, skew_join
from playmart.sources.scratch import materialize

SIMILAR_TRACKS = 10
MIN_SHARED_LISTENERS = 2
# Accounts with more tracks than this far exceed normal human listening.
LARGE_LIBRARY_SIZE = 2048
MIN_BASKETS = 5
MIN_LIBRARY_SIZE = 5


def find_audience_neighbours(
    events: DataFrame, top_k: int = SIMILAR_TRACKS
) -> DataFrame:
    """Return each track's ``top_k`` nearest neighbours by cosine similarity of their listener sets."""
    cooccurrence = Cooccurrence(
        get_started_tracks(events).toDF("group", "item"),
        MIN_SHARED_LISTENERS,
        LARGE_LIBRARY_SIZE,
    )
    return cooccurrence.closest_partners(top_k).selectExpr(
        "item_a AS track_id",
        "position",
        "item_b AS similar_track_id",
        "support AS shared_listeners",
        "support / sqrt(size_a * size_b) AS similarity",
    )


def find_frequent_track_sets(
    events: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Find frequent itemsets of two or three tracks, where a basket is the tracks one user played on one day.

    ``lift`` is the ratio of observed support to the support expected if the tracks were independent.
    """
    basket_key = concat_ws("/", "day", "user_id").alias("group")
    baskets = Cooccurrence(
        filter_play_events(events)
        .select(basket_key, col("track_id").alias("item"))
        .distinct(),
        min_baskets,
    )
    num_baskets = baskets.count_groups()
    return baskets.frequent_sets().selectExpr(
        *(
            f"get(items, {index}) AS track_{suffix}"
            for index, suffix in enumerate("abc")
        ),
        "support AS baskets",
        f"aggregate(sizes, support / {num_baskets}, (lift, size) -> lift / (size / {num_baskets})) AS lift",
    )


def find_similar_users(events: DataFrame) -> DataFrame:
    """Find pairs of users with at least five tracks each whose track sets have a Jaccard similarity of 0.5 or more.

    Identical sets are deduplicated before comparison, with the smallest user id as the representative.
    """
    libraries = materialize(get_started_tracks(events))
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    users = libraries.groupBy("user_id").agg(
        count("*").alias("size"),
        *(
            bit_xor(xxhash64(lit(name), "track_id")).alias(name)
            for name in fingerprint_cols[1:]
        ),
    )
    users = users.filter(col("size") >= MIN_LIBRARY_SIZE)
    representatives = users.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("owner")
    )
    users = materialize(
        skew_join(users, representatives, fingerprint_cols).select(
            "user_id", "owner", "size"
        )
    )

    distinct_sets = users.filter("user_id = owner").drop("owner")
    self_pairs = distinct_sets.selectExpr(
        "user_id AS small", "user_id AS large", "size AS shared", "1D AS jaccard"
    )
    pairs = _find_overlapping_sets(libraries, distinct_sets).unionByName(self_pairs)
    pairs = materialize(
        skew_join(
            users.selectExpr("owner AS small", "user_id AS small_user"), pairs, "small"
        )
    )
    pairs = salted_join(
        pairs,
        users.selectExpr("owner AS large", "user_id AS large_user"),
        "large",
        "small_user",
    )
    return pairs.filter("small != large OR small_user < large_user").selectExpr(
        "least(small_user, large_user) AS user_a",
        "greatest(small_user, large_user) AS user_b",
        "shared AS shared_tracks",
        "jaccard",
    )


def _find_overlapping_sets(libraries: DataFrame, users: DataFrame) -> DataFrame:
    """Find pairs of ``users`` whose track sets overlap by at least a third of the sum of their sizes.

    Uses prefix filtering (Xiao et al., 2008; Wang et al., 2012). With tracks in ascending frequency order, a
    pair's second shared track must occur early enough in both sets to reach the required overlap. Popular tracks
    sort last and so generate no candidates, without causing false negatives.
    """
    user_tracks = skew_join(libraries, users, "user_id")
    listener_counts = user_tracks.groupBy("track_id").agg(count("*").alias("audience"))
    ranked_tracks = with_lookback_columns(
        skew_join(user_tracks, listener_counts, "track_id").withColumn("one", lit(1)),
        detect_hot_groups(libraries, "user_id"),
        ["audience", "track_id"],
        earlier=sum_before("one"),
    )
    # "reach" is an upper bound on the overlap with another set, if this is the second track they share.
    tracks = materialize(
        ranked_tracks.filter("audience > 1").selectExpr(
            "track_id", "user_id", "size", "size - earlier + 1 AS reach"
        )
    )
    small = tracks.toDF("track_id", "small", "small_size", "small_reach")
    large = tracks.toDF("track_id", "large", "large_size", "large_reach")
    # In any matching pair, the overlap covers at least two thirds of the smaller set and half of the larger set.
    small_prefixes = small.filter("3 * small_reach >= 2 * small_size")
    large_prefixes = large.filter("2 * large_reach >= large_size")
    pair_cols = ["small", "small_size", "large", "large_size"]
    candidates = (
        salted_join(small_prefixes, large_prefixes, "track_id", "small")
        .filter(
            "(small_size, small) < (large_size, large) AND large_size <= 2 * small_size"
        )
        .filter("3 * least(small_reach, large_reach) >= small_size + large_size")
        .groupBy(*pair_cols)
        .count()
        .filter("count >= 2")
    )
    candidate_tracks = skew_join(candidates, small.select("small", "track_id"), "small")
    return (
        candidate_tracks.join(large, ["large", "track_id"], "left_semi")
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .filter("3 * shared >= small_size + large_size")
        .selectExpr(
            "small",
            "large",
            "shared",
            "shared / (small_size + large_size - shared) AS jaccard",
        )
    )
