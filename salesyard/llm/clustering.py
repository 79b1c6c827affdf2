"""Centroid clustering with exact results, sped up by Ptolemaic pivots.

The starting centroids stay in place as pivots. Each vector is stored with its distances to
them. Ptolemy's inequality bounds the distance of a vector x to a centroid c from below by

    |d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q)

for any two pivots p and q, so a round reads stored distances and computes few new ones: the
one to the centroid with the least bound, and those to centroids whose bound does not exceed
it. A centroid that has moved little from its pivot has bounds close to its true distances.
Bounds are rounded down by far more than their rounding errors, and distances are computed in
whole numbers, so the result equals that of comparing everything.

Vectors that are null, of another size or with null or non-finite components are left out.
Vectors without id, or with a repeated one, are clustered; only those with an id can start
a cluster, and of equal ids the lesser vector comes first. With fewer vectors than clusters,
there are as many clusters as vectors; an empty table gives no rows. Components beyond
`vectors.LARGEST` after scaling count as that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved
from salesyard.llm.vectors import matrix, summed, tally, whole_numbers

_SLACK = 1e-12


def squared(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Squared distances of points to one point, exact."""
    return np.square(points.astype(np.int64) - one).sum(axis=1)


def lengths(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of each point to each other one."""
    return np.sqrt(np.stack([squared(points, x) for x in others], axis=1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, own: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For each vector (row) and centroid (column), a number that their distance is not below.

    `to_pivots` holds the distances of vectors to pivots, `own` those of centroids and
    `between` those among pivots. Each pivot is paired with the next one.
    """
    bounds = np.zeros((len(to_pivots), len(own)))
    for p in range(len(between)):
        q = (p + 1) % len(between)
        if between[p, q] > 0:
            one, two = np.outer(to_pivots[:, p], own[:, q]), np.outer(to_pivots[:, q], own[:, p])
            np.maximum(bounds, (np.abs(one - two) - _SLACK * (one + two)) / between[p, q], out=bounds)
    return bounds * (1 - _SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared
    distance."""
    bounds = lower_bounds(to_pivots, lengths(centroids, pivots), lengths(pivots, pivots))
    guess = bounds.argmin(axis=1)
    limit = np.square(points.astype(np.int64) - centroids[guess]).sum(axis=1)
    open_pairs = np.square(bounds) * (1 - _SLACK) <= limit[:, None]
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_pairs[:, c])
        distances[rows, c] = squared(points[rows], centroid)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found]


def _measure(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = lengths(matrix(batch.column("point"), pivots.shape[1]), pivots)
                far = pa.ListArray.from_arrays(np.arange(0, far.size + 1, len(pivots), dtype=np.int32), far.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, far], ["vec_id", "point", "to_pivots"])

    return measure


def _read(batch: pa.RecordBatch, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return matrix(batch.column("point"), pivots.shape[1]), matrix(batch.column("to_pivots"), len(pivots))


def _sum_clusters(centroids: np.ndarray, pivots: np.ndarray):
    """For each centroid, the sum of its vectors and how many they are."""

    def one(batch: pa.RecordBatch) -> np.ndarray:
        points, to_pivots = _read(batch, pivots)
        found, _ = nearest(points, to_pivots, centroids, pivots)
        sums = [np.append(points[found == c].sum(axis=0, dtype=np.int64), np.count_nonzero(found == c)) for c in range(len(centroids))]
        return np.concatenate(sums)

    return lambda batches: summed(one(x) for x in batches if x.num_rows)


def _label(centroids: np.ndarray, pivots: np.ndarray):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distances = nearest(*_read(batch, pivots), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return label


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    Components are multiplied by `scale` and rounded down. The first centroids are the
    vectors whose seeded ids have the least SHA-256. Each round moves every centroid to the
    mean of its vectors, rounded down; centroids without vectors stay.
    """
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale, size).alias("point")).where("point is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(drawn, "point").limit(clusters).collect()
    if not first:
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance").limit(0), []
    pivots = np.array([x["point"] for x in first], dtype=np.int64)
    measured = saved(points.mapInArrow(_measure(pivots), "vec_id long, point array<int>, to_pivots array<double>"), "pivot-distances")

    centroids = pivots
    for _ in range(rounds):
        totals = tally(measured.mapInArrow(_sum_clusters(centroids, pivots), "slot long, amount long"), len(pivots) * (size + 1))
        moved = [totals[at : at + size + 1] for at in range(0, len(totals), size + 1)]
        centroids = np.array([[x // n for x in sums] if n else old for (*sums, n), old in zip(moved, centroids.tolist())], dtype=np.int64)
    return measured.mapInArrow(_label(centroids, pivots), "vec_id long, cluster int, distance long"), centroids.tolist()
