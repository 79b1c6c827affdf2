"""Find where a monthly series moves to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 3
# Costs this close are equal; the cut with fewer segments is taken then.
_NEAR = 1e-12


def best_cut(series: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """The starts of the segments that cut a series at the least cost.

    The cost is the squared deviations from each segment's mean, summed, and a price for
    each segment: ln(n) times the mean squared difference between neighbours, which is what
    chance alone would win by one more cut. The best cut up to each place is built from
    those up to the places before it.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    price = np.log(n) * np.mean(np.diff(series) ** 2)
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    costs, counts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    costs[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        deviations = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = costs[starts] + np.maximum(deviations, 0) + price
        near = np.flatnonzero(totals <= totals.min() * (1 + _NEAR))
        start = near[np.argmin(counts[near])]
        costs[end], counts[end], last[end] = totals[start], counts[start] + 1, start
    cut, end = [], n
    while end:
        end = int(last[end])
        cut.append(end)
    return cut[::-1]


def _levels(rows: pd.DataFrame) -> pd.DataFrame:
    months = rows["month"].to_numpy()
    first = months.min()
    series = np.zeros(months.max() - first + 1)
    series[months - first] = rows["revenue"].to_numpy()
    starts = best_cut(series)
    ends = [*starts[1:], len(series)]
    means = [series[a:b].mean() for a, b in zip(starts, ends)]
    return pd.DataFrame({"product_id": rows["product_id"].iloc[0], "first": first + np.array(starts), "last": first + np.array(ends) - 1, "mean_revenue": means})


def revenue_levels(monthly: DataFrame) -> DataFrame:
    """Segments of like revenue of every product, from (product_id, submitted_yyyy_mm, revenue).

    A product's series runs from its first to its last month with a revenue, and months in
    between without one count as 0. Rows without a product, month or revenue are left out.
    One task holds one product's months, however many lines were sold in them.
    """
    part = lambda i: F.substring_index("submitted_yyyy_mm", "-", i).cast("int")
    numbered = monthly.dropna(subset=["product_id", "submitted_yyyy_mm", "revenue"]).select(
        "product_id", (part(1) * 12 + part(-1) - 1).alias("month"), F.col("revenue").cast("double").alias("revenue")
    )
    found = numbered.groupBy("product_id").applyInPandas(_levels, "product_id string, first int, last int, mean_revenue double")
    name = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)
    return found.select("product_id", name("first").alias("first_month"), name("last").alias("last_month"), "mean_revenue")
