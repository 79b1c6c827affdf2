"""Clusters and codes of vectors against brute force. All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from salesyard.llm import queries
from salesyard.llm.clustering import lengths, lower_bounds
from salesyard.llm.vector_codes import hilbert_order

SCHEMA = "vec_id long, embedding array<float>, label int, distance string"


def _rows(count, seed):
    chance = random.Random(seed)
    centers = [[chance.gauss(0, 0.2) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + chance.gauss(0, 0.1) for x in chance.choice(centers)], chance.choice([1, 2, None]), "x") for i in range(count)]
    same = [(count + i, [0.25] * 64, 3, "x") for i in range(40)]
    odd = [(-1, None, 1, "x"), (-2, [0.5] * 63, 1, "x"), (-3, [None] + [0.5] * 63, 1, "x"), (-4, [float("nan")] * 64, 1, "x"), (-5, [float("inf")] * 64, 2, "x"), (-6, [], 1, "x")]
    return [*rows, *same, *odd, (None, [0.1] * 64, 1, "x")]


def _floats(row):
    return np.array(row, np.float32).astype(float)


def _usable(rows):
    return [x for x in rows if x[1] is not None and len(x[1]) == 64 and None not in x[1] and all(map(math.isfinite, x[1]))]


@pytest.fixture()
def folder(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
        return scratch

    return write


def _digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def _near(point, centers):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c)) for c in centers]
    return min(range(len(centers)), key=lambda c: (distances[c], c)), min(distances)


def _moved(points, found, centers):
    groups = [[p for p, (c, _) in zip(points, found) if c == i] for i in range(len(centers))]
    return [[sum(x) // len(g) for x in zip(*g)] if g else old for g, old in zip(groups, centers)]


@pytest.mark.parametrize("count", [400, 3])
def test_clusters_equal_brute_force(spark, folder, count):
    rows = _rows(count, 5)
    if count < 10:
        rows = rows[:count]
    usable = _usable(rows)
    points = [np.floor(_floats(x[1]) * 1024).astype(int).tolist() for x in usable]
    order = sorted((hashlib.sha256(f"3:{x[0]}".encode()).hexdigest(), i) for i, x in enumerate(usable) if x[0] is not None)
    centers = [points[i] for _, i in order[:8]]
    for _ in range(10):
        centers = _moved(points, [_near(p, centers) for p in points], centers)
    final = [_near(p, centers) for p in points]
    spread = [sum(d for c, d in final if c == i) for i in range(len(centers))]
    expected = sorted((x[0] or -9, c, d, spread[c], sum(spread), _digest(centers[c])) for x, (c, d) in zip(usable, final))
    got = queries.vector_clusters(spark, folder(rows)).collect()
    assert sorted((x[0] or -9, *x[1:]) for x in map(tuple, got)) == expected


@pytest.mark.parametrize("count", [300, 5])
def test_codes_equal_brute_force(spark, folder, count):
    rows = _rows(count, 6)
    if count < 10:
        rows = rows[:count]
    usable = _usable(rows)
    points = [np.floor(_floats(x[1]) * 256).astype(int).tolist() for x in usable]
    first = [p for _, p in sorted((x[0], p) for x, p in zip(usable, points) if x[0] is not None)][:64]
    codes, errors, books = [""] * len(points), [0] * len(points), []
    for part in range(16):
        own = [p[4 * part : 4 * part + 4] for p in points]
        entries = [p[4 * part : 4 * part + 4] for p in first]
        for _ in range(2):
            entries = _moved(own, [_near(p, entries) for p in own], entries)
        for i, (entry, distance) in enumerate(_near(p, entries) for p in own):
            codes[i] += f"{entry:02x}"
            errors[i] += distance
        books += [x for entry in entries for x in entry]
    by_label = {}
    for x, error in zip(usable, errors):
        by_label[x[2]] = by_label.get(x[2], 0) + error
    expected = sorted((x[0] or -9, code, error, by_label[x[2]], _digest(books)) for x, code, error in zip(usable, codes, errors))
    got = queries.vector_codes_of_parts(spark, folder(rows)).collect()
    assert sorted((x[0] or -9, *x[1:]) for x in map(tuple, got)) == expected


def test_no_usable_vectors(spark, folder):
    for rows in ([], [(1, None, 1, "x")], [(None, [0.5] * 64, 1, "x")]):
        assert queries.vector_clusters(spark, folder(rows)).count() == 0
        assert queries.vector_codes_of_parts(spark, folder(rows)).count() == 0


def test_bounds_stay_below_distances():
    chance = np.random.default_rng(1)
    for spread in (3, 1000, 1 << 27):
        points, centers, pivots = (chance.integers(-spread, spread, (n, 64)) for n in (500, 8, 8))
        centers[0], pivots[1] = points[0], pivots[0]
        bounds = lower_bounds(lengths(points, pivots), lengths(centers, pivots), lengths(pivots, pivots))
        assert (bounds <= lengths(points, centers)).all()


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    line = grid[hilbert_order(grid * 146)]
    assert len(np.unique(line, axis=0)) == 512 and np.abs(np.diff(line, axis=0)).sum(axis=1).mean() < 1.6
