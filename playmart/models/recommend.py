"""Item-to-item recommendations based on consecutively played tracks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lit

from playmart.operators.catalog import get_track_details
from playmart.operators.ordered import (
    detect_hot_groups,
    with_lookback_columns,
    sum_before,
)
from playmart.operators.plays import (
    find_listens,
    sequence_starts,
    get_started_tracks,
    aggregate_track_totals,
)
from playmart.operators.ranking import number_rows, top_k
from playmart.operators.skew import explode_range, skew_join
from playmart.schemas import DOUBLE, INT, STRING, Table, columns
from playmart.sources.scratch import materialize

RECOMMENDATIONS_PER_USER = 10
NEIGHBOURS_PER_TRACK = 10
# Pseudo-count added to each track's listener count to down-weight pairs seen only once.
AUDIENCE_PRIOR = 5
POPULARITY_POWER = 0.25
# Scores are summed as fixed-point integers at this scale, so rankings don't depend on summation order.
SCORE_SCALE = 10**9

MIXES_PER_USER = 3
MIX_FAVOURITES = 10
MIX_DISCOVERIES = 10

RECOMMENDATIONS = Table(
    "recommendations",
    columns(user_id=STRING, position=INT, track_id=STRING, score=DOUBLE),
)


@dataclass(frozen=True)
class NeighbourModel:
    """An item-to-item model. Only consecutive starts are paired, so training is linear in the number of events.

    ``tracks`` assigns each started track an index (``no``) by descending listener count, ``libraries`` holds the
    indices each user started, and ``neighbours`` maps each index to its top ``neighbour`` indices with a ``score``.
    """

    tracks: DataFrame
    libraries: DataFrame
    neighbours: DataFrame

    @classmethod
    def fit(
        cls, events: DataFrame, neighbours_per_track: int = NEIGHBOURS_PER_TRACK
    ) -> NeighbourModel:
        """Fit on all track starts. A higher ``neighbours_per_track`` gives more candidates at proportional cost."""
        transitions = materialize(
            sequence_starts(events).select("user_id", "track_id", "prev_track_id")
        )
        user_tracks = materialize(transitions.select("user_id", "track_id").distinct())
        listener_counts = user_tracks.groupBy("track_id").agg(
            count("*").alias("audience")
        )
        tracks = number_rows(listener_counts, [desc("audience"), "track_id"], "no")

        pair_exprs = (
            "least(track_id, prev_track_id) AS a",
            "greatest(track_id, prev_track_id) AS b",
        )
        pairs = transitions.filter("prev_track_id != track_id").groupBy(
            *map(expr, pair_exprs)
        )
        pairs = pairs.agg(count_distinct("user_id").alias("users"))
        for side in "ab":
            pairs = skew_join(
                pairs, tracks.toDF(side, f"audience_{side}", f"no_{side}"), side
            )
        symmetric_pairs_expr = """
            stack(2, no_a, audience_a, no_b, audience_b, no_b, audience_b, no_a, audience_a)
            AS (no, audience, neighbour, reach)"""
        score_expr = f"ceil({SCORE_SCALE}D * users / (audience + {AUDIENCE_PRIOR}) * pow(reach, {POPULARITY_POWER}))"
        scored = pairs.selectExpr("users", symmetric_pairs_expr).selectExpr(
            "no", "neighbour", f"{score_expr} AS score"
        )
        neighbours = top_k(
            scored, ["no"], [desc("score"), "neighbour"], neighbours_per_track
        ).drop("position")
        return cls(
            tracks,
            skew_join(user_tracks, tracks, "track_id").select("user_id", "no"),
            neighbours,
        )

    def recommend(self, k: int = RECOMMENDATIONS_PER_USER) -> DataFrame:
        """Return the top ``k`` tracks for each user, excluding tracks they have already started."""
        return self._lists(self.neighbours, k)

    def most_popular(self, k: int = RECOMMENDATIONS_PER_USER) -> DataFrame:
        """Return a popularity baseline: the top ``k`` tracks by listener count that each user has not started."""
        return self._lists(self.neighbours.limit(0), k)

    def _lists(self, neighbours: DataFrame, k: int) -> DataFrame:
        ranked = _rank_unheard_tracks(
            self.libraries,
            neighbours,
            self.tracks.selectExpr("no", "no AS rank"),
            [],
            k,
        )
        return skew_join(ranked, self.tracks, "no").select(
            *RECOMMENDATIONS.schema.names
        )


def _rank_unheard_tracks(
    history: DataFrame,
    neighbours: DataFrame,
    popularity: DataFrame,
    group_cols: list[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` track indices per user and ``group_cols``, excluding those in ``history``.

    Candidates from ``popularity`` score 0, so they only pad short lists, and ties are broken by popularity.
    Enough are fetched to leave ``k`` new tracks even if the user's whole history is at the top of the ranking.
    """
    keys = ["user_id", *group_cols]
    ranks = explode_range(
        history.groupBy(*keys).count(), keys, lit(1), col("count") + k, "rank"
    )
    popular_candidates = skew_join(ranks, popularity, [*group_cols, "rank"]).selectExpr(
        *keys, "no", "0L AS score"
    )
    neighbour_candidates = skew_join(
        history, neighbours, [*group_cols, "no"]
    ).selectExpr(*keys, "neighbour AS no", "score")
    unheard = (
        popular_candidates.unionByName(neighbour_candidates)
        .unionByName(history, allowMissingColumns=True)
        .groupBy(*keys, "no")
        .agg(
            (F.sum("score") / SCORE_SCALE).alias("score"),
            expr("any(score IS NULL) AS is_heard"),
        )
        .filter("NOT is_heard")
    )
    return top_k(unheard, keys, [desc("score"), "no"], k)


def count_hits(recommendations: DataFrame, holdout_events: DataFrame) -> int:
    """Count the recommendations whose user started the track in ``holdout_events``."""
    return recommendations.join(
        get_started_tracks(holdout_events), ["user_id", "track_id"]
    ).count()


def build_genre_mixes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build playlists that alternate favourites and new tracks for each user's top three genres by listening time.

    New tracks are neighbours of the user's tracks in the genre, padded with the genre's most popular tracks.
    A track appears in at most one mix per user. Users with no listens to a track with a genre get no mixes.
    """
    mix_keys = ["user_id", "genre"]
    model = NeighbourModel.fit(events)
    details = get_track_details(catalog, "track_name", "track_genre").withColumnRenamed(
        "track_genre", "genre"
    )
    tracks = materialize(
        details.filter("genre IS NOT NULL")
        .join(model.tracks, "track_id", "left")
        .drop("audience")
    )
    track_totals = skew_join(
        aggregate_track_totals(find_listens(events)), tracks, "track_id"
    )
    track_totals = materialize(
        track_totals.select(*mix_keys, "track_id", "no", "listen_ms")
    )
    genre_totals = track_totals.groupBy(*mix_keys).agg(
        F.sum("listen_ms").alias("genre_ms")
    )
    mixes = materialize(
        top_k(
            genre_totals,
            ["user_id"],
            [desc("genre_ms"), "genre"],
            MIXES_PER_USER,
            "mix_no",
        )
    )

    started = tracks.filter("no IS NOT NULL").selectExpr("genre", "no", "1 AS one")
    history = (
        skew_join(model.libraries, started, "no")
        .select(*mix_keys, "no")
        .union(track_totals.select(*mix_keys, "no"))
    )
    history = materialize(skew_join(history, mixes, mix_keys, "left_semi").distinct())
    popularity = with_lookback_columns(
        started, detect_hot_groups(started, "genre"), ["no"], above=sum_before("one")
    )
    neighbours = skew_join(
        model.neighbours, started.selectExpr("no AS neighbour", "genre"), "neighbour"
    )
    discoveries = _rank_unheard_tracks(
        history,
        neighbours,
        popularity.withColumn("rank", col("above") + 1),
        ["genre"],
        MIX_DISCOVERIES,
    )

    favourites = top_k(
        track_totals, mix_keys, [desc("listen_ms"), "track_id"], MIX_FAVOURITES
    )
    mix_tracks = favourites.selectExpr(
        *mix_keys, "track_id", "position AS turn", "false AS is_new"
    ).union(
        skew_join(discoveries, tracks.select("no", "track_id"), "no").selectExpr(
            *mix_keys, "track_id", "position", "true"
        )
    )
    ordered = top_k(
        mix_tracks.join(mixes, mix_keys),
        mix_keys,
        ["turn", "is_new"],
        MIX_FAVOURITES + MIX_DISCOVERIES,
    )
    return skew_join(
        ordered, tracks.select("track_id", "track_name"), "track_id"
    ).select(
        "user_id", "mix_no", "genre", "position", "track_id", "track_name", "is_new"
    )
