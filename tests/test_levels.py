"""Lasting changes of monthly revenue against every possible cut, on made-up series."""

import itertools
import math

import numpy as np
import pytest

from salesyard.operators.levels import best_cut, revenue_levels


def _cost(series, starts):
    parts = [series[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
    price = math.log(len(series)) * np.mean(np.diff(series) ** 2)
    return sum(((x - x.mean()) ** 2).sum() + price for x in parts)


def _cuts(n, shortest=3):
    for size in range(n // shortest):
        for inner in itertools.combinations(range(shortest, n - shortest + 1), size):
            starts = [0, *inner]
            if all(b - a >= shortest for a, b in zip(starts, [*starts[1:], n])):
                yield starts


def test_no_other_cut_costs_less():
    chance = np.random.default_rng(3)
    several = 0
    for n in [*range(6, 15)] * 6:
        series = np.round(chance.normal(0, 1, n) + 40 * chance.integers(0, 2, 5).repeat(3)[:n], 2) + 1e4
        got = best_cut(series)
        assert got in list(_cuts(n))
        assert _cost(series, got) == pytest.approx(min(_cost(series, x) for x in _cuts(n)), rel=1e-9)
        several += len(got) > 1
    assert several > 10


def test_constant_and_short_series_stay_whole():
    assert best_cut(np.full(30, 0.1)) == [0] and best_cut(np.array([1.0, 1, 1, 99, 99])) == [0] and best_cut(np.array([5.0])) == [0]


def test_levels_of_products(spark):
    months = [f"2018-{m:02d}" for m in range(7, 13)] + [f"2019-{m:02d}" for m in range(1, 7)]
    rows = [("p", m, 10.0 if i < 6 else 90.0) for i, m in enumerate(months)]
    rows += [("q", "2017-12", 4.0), ("q", "2018-02", 2.0), ("q", None, 9.0), (None, "2018-01", 9.0), ("q", "2018-09", None)]
    found = revenue_levels(spark.createDataFrame(rows, "product_id string, submitted_yyyy_mm string, revenue double"))
    assert sorted(map(tuple, found.collect())) == [("p", "2018-07", "2018-12", 10.0), ("p", "2019-01", "2019-06", 90.0), ("q", "2017-12", "2018-02", 2.0)]
    assert found.where("false").count() == 0
