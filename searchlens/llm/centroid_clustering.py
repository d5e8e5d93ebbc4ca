"""K-means clustering in whole numbers that compares few vectors with all centroids."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved

# Larger components could give squared distances beyond 64 bits.
LARGEST = 2.0**27
# Bounds are kept as floats; a bound this close to the other one decides nothing.
SLACK = 1e-9


class Clustering(NamedTuple):
    """``rows`` has id, cluster and distance (squared); ``centroids`` one row per cluster."""

    rows: DataFrame
    centroids: np.ndarray


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, points by centroids. Sums may wrap, their total does not."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(axis=1)


def drifts(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each centroid is now from where it was in each past round; and the furthest other one.

    ``history`` is rounds x clusters x dimensions, the present round last. The first result
    loosens the bound on a vector's own centroid, the second the bound on all others.
    """
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))
    clusters = np.arange(moved.shape[1])
    others = np.zeros_like(moved)
    if len(clusters) > 1:
        order = np.argsort(moved, axis=1)
        first, second = order[:, -1:], order[:, -2:-1]
        furthest = np.where(clusters == first, second, first)
        others = np.take_along_axis(moved, furthest, axis=1)
    return moved, others


def assign(points: np.ndarray, known: list[np.ndarray], history: np.ndarray) -> list[np.ndarray]:
    """The nearest centroid of each point, with the bounds that spare later comparisons.

    ``known`` is what this function returned for the points in an earlier round: cluster,
    the round in which the point was last compared with all centroids, and its distances
    then to its own and to the nearest other centroid. By the triangle inequality these
    change by no more than the centroids' displacement since that round. The displacement
    is taken as one step, from the centroids kept in ``history``, and not summed up round
    by round. Points whose bounds overlap are compared with all centroids again.
    """
    cluster, since, own, other = (column.copy() for column in known)
    unsure = since < 0
    if len(history) > 1:
        moved, moved_others = drifts(history)
        at = np.maximum(since, 0), np.maximum(cluster, 0)
        unsure |= (own + moved[at]) * (1 + SLACK) + SLACK >= other - moved_others[at]
    if unsure.any():
        distances = squared_distances(points[unsure], history[-1])
        nearest = distances.argmin(axis=1)  # the smaller number among equals
        rows = np.arange(len(nearest))
        cluster[unsure], since[unsure] = nearest, len(history) - 1
        own[unsure] = np.sqrt(distances[rows, nearest])
        distances[rows, nearest] = np.iinfo(np.int64).max
        other[unsure] = np.sqrt(distances.min(axis=1))
    return [cluster, since, own, other]


STATE = ("cluster", "since", "own", "other")
STATE_SCHEMA = "cluster int, since int, own double, other double"


def _points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(-1, dims)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster vectors around ``k`` centroids that are moved ``rounds`` times.

    Each component x counts as the whole number floor(scale * x), so that the result does
    not depend on the order of any sum. The first centroids are the k vectors whose ids
    have the smallest SHA-256 after ``seed``. A round puts each vector to its nearest
    centroid and moves the centroids to the floor of the mean; empty ones stay. After the
    last round vectors are put to their nearest centroid once more.

    Each round is one pass over the vectors, written to the shared folder. Only k sums a
    round reach the driver, and only the centroids of past rounds go to the tasks.

    * Vectors without exactly ``dims`` components, or with a NULL, infinite or NaN one, are
      left out; so are those with a scaled component beyond 2**27, as a distance would not
      fit 64 bits.
    * With fewer than k vectors there are as many clusters as vectors; an empty table gives none.
    * Ties go to the centroid with the smaller number.
    * Repeated rows count each time. Further columns are ignored.
    """
    vector = F.col(vector_col)
    sound = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale <= LARGEST))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    points = saved(vectors.where(sound).select(F.col(id_col).alias("id"), whole.alias("point")), "points")

    drawn = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "point").limit(k)
    history = np.array([[row.point for row in drawn.select("point").collect()]], np.int64).reshape(1, -1, dims)
    kind = points.schema["id"].dataType.simpleString()
    state = points.select("*", F.lit(-1).alias("cluster"), F.lit(-1).alias("since"), F.lit(0.0).alias("own"), F.lit(0.0).alias("other"))
    for _ in range(rounds):
        state = saved(_next_round(state, history, kind, dims), "assigned-points")
        moved = history[-1].copy()
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("point")[i]).alias(f"sum_{i}") for i in range(dims)])
        for cluster, n, *total in sums.collect():
            moved[cluster] = [component // n for component in total]
        history = np.concatenate([history, moved[None]])
    return Clustering(_measured(_next_round(state, history, kind, dims), history[-1], kind, dims), history[-1])


def _next_round(state: DataFrame, history: np.ndarray, kind: str, dims: int) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = assign(_points(batch, dims).astype(np.int64), [batch[c].to_numpy() for c in STATE], history)
                columns = [batch["id"], batch["point"], *map(pa.array, found)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "point", *STATE])

    return state.mapInArrow(step, f"id {kind}, point array<int>, {STATE_SCHEMA}")


def _measured(state: DataFrame, centroids: np.ndarray, kind: str, dims: int) -> DataFrame:
    """The exact squared distance of each vector from its own centroid."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = _points(batch, dims).astype(np.int64) - centroids[batch["cluster"].to_numpy()]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["cluster"], pa.array((apart**2).sum(axis=1))], ["id", "cluster", "distance"]
                )

    return state.mapInArrow(measure, f"id {kind}, cluster int, distance long")
