"""Taste as vectors: segments of listeners and embeddings of tracks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from playmart.functions.dice import DEFAULT_SEED, DeterministicRandom
from playmart.operators.catalog import get_primary_genres
from playmart.operators.plays import find_starts, get_started_tracks
from playmart.operators.ranking import number_rows
from playmart.operators.skew import skew_join
from playmart.schemas import BIGINT, DOUBLE, INT, STRING, Table, columns
from playmart.sources.scratch import materialize

NUM_SEGMENTS = 8
EMBEDDING_SIZE = 32
MIN_EMBEDDED_LISTENERS = 5
SMOOTHING_PASSES = 1

SEGMENT_CENTRES = Table(
    "segment_centres",
    columns(segment=INT, listeners=BIGINT, genre=STRING, share=DOUBLE),
)


def segment_listeners(
    events: DataFrame,
    catalog: DataFrame,
    segments: int = NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means on each genre's share of their starts. The vectors are sparse.

    Returns the users with their segment and distance from its centre, and the centres by genre.
    """
    starts = skew_join(find_starts(events), get_primary_genres(catalog), "track_id")
    counts = materialize(starts.groupBy("user_id", "genre").count())
    genres = number_rows(counts.select("genre").distinct(), ["genre"], "axis", after=-1)
    users = materialize(
        skew_join(counts, genres, "genre")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("starts"),
            expr("sort_array(collect_list((axis, count))) AS by_axis"),
        )
        .sortWithinPartitions("user_id")
    )
    if (axes := genres.count()) > 1:
        shares = expr("transform(by_axis.count, count -> count / starts)")
        vectors = materialize(
            users.withColumn(
                "features", _sparse_vector(axes, col("by_axis.axis"), shares)
            )
        )
        model = KMeans(
            k=segments, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
        ).fit(vectors)
        users = model.transform(vectors)
    else:
        users = users.withColumn("segment", lit(0))

    entries = materialize(
        users.selectExpr("user_id", "starts", "segment", "inline(by_axis)")
    )
    # The list has one entry per segment.
    sizes = (
        users.groupBy("segment")
        .count()
        .agg(expr("collect_list((segment, count AS listeners))"))
        .scalar()
    )
    sums = entries.groupBy("segment", "axis").agg(expr("sum(count / starts) AS total"))
    centres = materialize(
        genres.select("*", inline(sizes))
        .join(sums, ["segment", "axis"], "left")
        .withColumn("share", expr("coalesce(total, 0) / listeners"))
    )
    # A user's squared distance is the centre's own squared length, corrected on the user's few axes.
    corrections = (
        skew_join(
            entries, centres.select("segment", "axis", "share"), ["segment", "axis"]
        )
        .groupBy("user_id", "starts", "segment")
        .agg(expr("sum(pow(count / starts - share, 2) - share * share) AS correction"))
    )
    lengths = centres.groupBy("segment").agg(
        expr("sum(share * share) AS squared_length")
    )
    distance = "sqrt(greatest(round(squared_length + correction, 14), 0)) AS distance"
    members = skew_join(corrections, lengths, "segment").selectExpr(
        "user_id", "starts", "segment", distance
    )
    return members, centres.select(*SEGMENT_CENTRES.schema.names)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An ML vector. No cast makes one, but the JSON reader does from its stored form, in which type 0 is sparse."""
    stored = struct(
        expr("0 AS type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(stored.alias("vector"))), columns(vector=VectorUDT())
    )["vector"]


def embed_tracks(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A unit vector for each track with enough listeners; tracks with alike audiences lie close.

    Follows FastRP (Chen et al., 2019): users start with random signs, and then tracks and users take turns
    at becoming the normalised sum of their neighbours. Each turn is a join and a sum, so neither the
    vocabulary nor any audience has to fit in one place. Neighbours with many links of their own count less.
    """
    libraries = materialize(get_started_tracks(events))
    axes = [f"x{axis}" for axis in range(EMBEDDING_SIZE)]
    length = f"sqrt({' + '.join(f'{x} * {x}' for x in axes)})"

    def gather(vectors: DataFrame, source: str, target: str) -> DataFrame:
        weighted = vectors.selectExpr(
            source,
            *(f"{x} / (greatest(length, 1e-12) * sqrt(links)) AS {x}" for x in axes),
        )
        sums = skew_join(libraries, weighted, source).groupBy(target)
        return sums.agg(
            count("*").alias("links"), *(expr(f"sum({x}) AS {x}") for x in axes)
        ).selectExpr("*", f"{length} AS length")

    signs = (f"2D * getbit(bits, {axis}) - 1 AS {x}" for axis, x in enumerate(axes))
    users = (
        libraries.groupBy("user_id")
        .agg(count("*").alias("links"))
        .withColumn("bits", DeterministicRandom(seed, "user_id").bits("embedding"))
        .selectExpr("user_id", "links", "1D AS length", *signs)
    )
    tracks = gather(users, "user_id", "track_id")
    for _ in range(SMOOTHING_PASSES):
        tracks = gather(gather(tracks, "track_id", "user_id"), "user_id", "track_id")
    unit = f"transform(array({', '.join(axes)}), x -> if(length > 0, x / length, {EMBEDDING_SIZE**-0.5}D))"
    embedded = tracks.filter(col("links") >= MIN_EMBEDDED_LISTENERS)
    return embedded.selectExpr("track_id", "links AS listeners", f"{unit} AS embedding")
