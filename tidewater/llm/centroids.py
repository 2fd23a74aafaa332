"""Exact k-means on an integer grid, with bounds that rule most distances out.

Each vector remembers its nearest and second-nearest centroid and bounds on its distances
to them. When centroids move, the bounds loosen by as much as they moved, and a vector whose
bounds still tell its centroid apart is left alone. Any other vector starts from the closer
one of its two remembered centroids and looks through that centroid's neighbours, nearest
first, inside a ball that shrinks whenever a closer centroid turns up. Survivors are
compared by whole numbers, so results don't depend on rounding or on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import discard, saved, table

CLUSTERS, ROUNDS = 8, 10
SIZE = 64
GRID = 1024
SEED = 3
# Distances are kept as floating-point numbers between rounds; this covers their rounding.
SLACK = 1e-3


def grid_points(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """``id, point`` for the usable vectors, each component x as the integer floor(GRID * x).

    Left out are vectors that are null, have another number of components, or hold null or
    non-finite ones, or ones so large that a squared distance would not fit a long.
    """
    largest = 2.0**30 / (GRID * size**0.5)
    wide = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = wide.filter(F.size("vector") == size).filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < largest, F.lit(False))))
    return usable.select("id", F.transform("vector", lambda x: F.floor(x * GRID).cast("int")).alias("point"))


def _first_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """The points whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256)
    rows = points.orderBy(order, "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.int64)


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centroid in the same row."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of each point, and the squared distances to them.

    ``first`` and ``second`` are two different centroids to start from. Equally near
    centroids are ordered by number.
    """
    apart = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(2).astype(float))
    neighbours = np.argsort(apart, axis=1, kind="stable")
    near, far = first.copy(), second.copy()
    near_d, far_d = _squared(points, centroids[near]), _squared(points, centroids[far])
    swap = (far_d < near_d) | ((far_d == near_d) & (far < near))
    near[swap], far[swap] = far[swap], near[swap]
    near_d[swap], far_d[swap] = far_d[swap], near_d[swap]
    start, other, to_start = near.copy(), far.copy(), np.sqrt(near_d.astype(float))
    rows = np.arange(len(points))
    for rank in range(len(centroids)):
        each = neighbours[start[rows], rank]
        # A centroid nearer than the second one lies inside this ball around the start.
        inside = apart[start[rows], each] <= to_start[rows] + np.sqrt(far_d[rows].astype(float)) + SLACK
        rows, each = rows[inside], each[inside]
        if not len(rows):
            break
        new = (each != start[rows]) & (each != other[rows])
        at, c = rows[new], each[new]
        d = _squared(points[at], centroids[c])
        first_now = (d < near_d[at]) | ((d == near_d[at]) & (c < near[at]))
        second_now = ~first_now & ((d < far_d[at]) | ((d == far_d[at]) & (c < far[at])))
        won = at[first_now]
        far[won], far_d[won] = near[won], near_d[won]
        near[won], near_d[won] = c[first_now], d[first_now]
        far[at[second_now]], far_d[at[second_now]] = c[second_now], d[second_now]
    return near, far, near_d, far_d


def _assigner(centroids: np.ndarray, moves: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Bring the state of each vector up to date after the centroids moved by ``moves``."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(centroids) < 2 or not len(batch):
                yield batch
                continue
            first, second = batch["cluster"].to_numpy().copy(), batch["second"].to_numpy().copy()
            upper = batch["upper"].to_numpy() + moves[first]
            furthest = np.array([np.delete(moves, c).max() for c in range(len(moves))])
            lower = batch["lower"].to_numpy() - furthest[first]
            unsure = np.flatnonzero(~(upper + SLACK < lower))
            if len(unsure):
                points = np.stack(batch["point"].to_numpy()[unsure]).astype(np.int64)
                near, far, near_d, far_d = nearest(points, centroids, first[unsure], second[unsure])
                first[unsure], second[unsure] = near, far
                upper[unsure], lower[unsure] = np.sqrt(near_d.astype(float)), np.sqrt(far_d.astype(float))
            yield batch.assign(cluster=first, second=second, upper=upper, lower=lower)

    return assign


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's sum over its count, rounded down; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.col("point")[i].cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = SIZE,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` (squared) for each usable vector, and the final centroids.

    The first centroids are the vectors whose ids have the smallest hashes; with fewer usable
    vectors than ``clusters`` there are fewer centroids, and without any the result is empty.
    Repeated rows count as often as they occur. The state of a round is written to the shared
    checkpoint folder and replaces the one before.
    """
    points = grid_points(vectors, id_col, vector_col, size)
    state = saved(
        points.select(
            "id", "point", F.lit(0).alias("cluster"), F.lit(1).alias("second"),
            F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
        ),
        "points",
    )
    centroids = _first_centroids(state, clusters)
    moves = np.zeros(len(centroids))
    for _ in range(rounds if len(centroids) else 0):
        assigned = saved(state.mapInPandas(_assigner(centroids, moves), state.schema), "clusters")
        discard(state)
        state, means = assigned, _means(assigned, centroids)
        moves = np.sqrt(((means - centroids) ** 2).sum(1).astype(float))
        if not moves.any():
            break
        centroids = means
    state = state.mapInPandas(_assigner(centroids, moves), state.schema)

    def squared(to: np.ndarray) -> Column:
        centre = F.array(*[F.lit(int(x)) for x in to])
        gaps = F.zip_with("point", centre, lambda x, c: (x - c).cast("long") * (x - c).cast("long"))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    distance = F.lit(0).cast("long")
    for number, centre in enumerate(centroids):
        distance = F.when(F.col("cluster") == number, squared(centre)).otherwise(distance)
    return state.select("id", "cluster", distance.alias("distance")), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, the clusters' inertia and a digest of their centroid."""
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    found = saved(found, "distances")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
