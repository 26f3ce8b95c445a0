"""Graph models: artist collaborations, account households and track PageRank."""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    sha2,
    size,
    sort_array,
    translate,
    trim,
    unhex,
)

from playmart.operators.catalog import parse_artist_names, get_track_details
from playmart.operators.components import with_connected_components
from playmart.operators.plays import sequence_starts
from playmart.operators.ranking import best_by
from playmart.operators.skew import skew_join
from playmart.session import session_settings
from playmart.sources.scratch import materialize

DAMPING = 0.85
# Guaranteed upper bound on the relative error of each score.
PAGERANK_TOLERANCE = 0.001
STEPS_PER_CHECK = 5
MAX_CHECKS = 100
# Broadcasts are collected on the driver first, so cap the total rows broadcast across all iterations
# (about 50 MB). Later iterations use a shuffle join.
MAX_BROADCAST_NODES = 1_000_000
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_artist_components(catalog: DataFrame) -> DataFrame:
    """Return each artist's direct collaborator count and connected component in the collaboration graph."""
    names = sort_array(parse_artist_names("artists")).alias("names")
    lineups = get_track_details(catalog, "artists").select(names).distinct()
    credits = materialize(
        lineups.select(
            unhex(sha2(array_join("names", ";"), 256)).alias("lineup"),
            size("names").alias("size"),
            "names",
        ).select("lineup", "size", explode("names").alias("artist"))
    )
    # Count each artist's largest lineup by its size and join only the smaller ones to find more collaborators.
    # This avoids a quadratic self-join on a compilation that credits thousands of artists.
    artists = credits.groupBy("artist").agg(
        best_by("lineup", "size").alias("main"), F.max("size").alias("size")
    )
    other_credits = skew_join(credits.drop("size"), artists, "artist").filter(
        "lineup != main"
    )
    partners = skew_join(
        other_credits, credits.selectExpr("lineup", "artist AS partner"), "lineup"
    )
    additional_counts = (
        skew_join(
            partners,
            credits.selectExpr("lineup AS main", "artist AS partner"),
            ["main", "partner"],
            "left_anti",
        )
        .groupBy("artist")
        .agg(count_distinct("partner").alias("further"))
    )
    collaborator_counts = artists.join(additional_counts, "artist", "left").selectExpr(
        "artist", "size - 1 + coalesce(further, 0) AS collaborators"
    )
    return with_connected_components(
        collaborator_counts, credits.filter("size > 1"), "artist", ["lineup"]
    )


def find_households(profiles: DataFrame) -> DataFrame:
    """Group users into connected components by shared email or postal address.

    Matching ignores leading and trailing spaces and ASCII case.
    """
    normalized = translate(
        trim("value"), string.ascii_uppercase, string.ascii_lowercase
    )
    contacts = profiles.unpivot(
        "user_id", ["mail", "address"], "field", "value"
    ).withColumn("value", normalized)
    return with_connected_components(
        profiles.select("user_id"),
        contacts.filter("value != ''"),
        "user_id",
        ["field", "value"],
    )


def compute_track_pagerank(events: DataFrame) -> DataFrame:
    """Compute each started track's PageRank in the graph of track-to-track transitions within sessions."""
    transitions = materialize(
        sequence_starts(events)
        .groupBy(nullif("prev_track_id", "track_id").alias("from_track_id"), "track_id")
        .agg(count("*").alias("weight"))
    )
    endpoints = transitions.selectExpr(
        "stack(2, track_id, if(from_track_id IS NULL, 0, weight), 0L, from_track_id, 0L, weight)"
        " AS (track_id, arriving, leaving)"
    )
    nodes = materialize(
        endpoints.filter("track_id IS NOT NULL")
        .groupBy("track_id")
        .agg(F.sum("arriving").alias("in_weight"), F.sum("leaving").alias("out_weight"))
        .withColumn("node", monotonically_increasing_id())
    )
    sources = nodes.selectExpr(
        "track_id AS from_track_id", "node AS source", "out_weight"
    )
    edges = skew_join(
        skew_join(transitions, sources, "from_track_id"),
        nodes.select("track_id", "node"),
        "track_id",
    )
    scores = pagerank(
        nodes,
        edges.selectExpr("source", "node AS target", "weight / out_weight AS share"),
    )
    return nodes.join(scores, "node").select("track_id", "in_weight", "score")


def pagerank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    Each edge's ``share`` is the transition probability from ``source`` to ``target``.

    Scores are proportional to the solution of ``mass = 1 + DAMPING * inflow``, which needs no special handling
    of dangling nodes. The largest absolute change in an iteration bounds the relative error of every mass,
    which gives the convergence criterion. Rescaling to the expected total at convergence removes the
    slowest-decaying error term. It is disabled once it stops helping, since plain iteration always converges.
    """
    # Zero-weight self-loops keep every node in the join and expose its mass from the previous iteration.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    edges = materialize(edges.unionByName(self_loops).hint("rebalance", "target"))
    broadcasts_left = MAX_BROADCAST_NODES // max(nodes.count(), 1)
    masses = nodes.selectExpr("node AS source", "1D AS mass")
    should_rescale, prev_delta = True, math.inf
    for _ in range(MAX_CHECKS):
        for _ in range(STEPS_PER_CHECK):
            if broadcasts_left:
                contributions = edges.join(broadcast(masses), "source")
                broadcasts_left = broadcasts_left - 1
            else:
                # The hint prevents an automatic broadcast join and avoids sorting the edges.
                contributions = skew_join(edges, masses.hint("shuffle_hash"), "source")
            masses = (
                contributions.groupBy("target")
                .agg(
                    expr(f"1 + {DAMPING} * sum(share * mass)"),
                    expr("max(mass) FILTER (WHERE share = 0)"),
                )
                .toDF("source", "mass", "before")
            )
        with session_settings(masses.sparkSession, _FREE_SHUFFLE_FILES):
            masses = materialize(masses)
        num_nodes, total_mass, prev_total_mass, delta = masses.selectExpr(
            "count(*)", "sum(mass)", "sum(before)", "max(abs(mass - before))"
        ).first()
        # Normalizing by the total mass can double the relative error.
        if not num_nodes or 2 * delta <= PAGERANK_TOLERANCE * (1 - delta):
            return masses.select(
                col("source").alias("node"),
                (col("mass") / lit(total_mass)).alias("score"),
            )
        should_rescale = should_rescale and delta < 2 / 3 * prev_delta
        prev_delta = delta
        if should_rescale:
            propagated_fraction = (total_mass - num_nodes) / prev_total_mass
            masses = masses.withColumn(
                "mass",
                col("mass") * (num_nodes / (1 - propagated_fraction) / total_mass),
            )
    raise RuntimeError(
        f"PageRank did not settle within {MAX_CHECKS * STEPS_PER_CHECK} steps"
    )
