"""Mix sources to target weights by fitting a word budget with whole documents.

Every source gets a target number of words. Whole rounds through the source come first;
what is left of the target is a subset-sum problem over document lengths. Spark counts
the documents of each exact length, a bounded knapsack per source chooses how many of
each length to take, and a seeded order chooses which ones.

Sources are ordered by code point, NULL last, and weigh 5, 2, 1, 5, 2, 1 and so on.
Together they share `total_share` times all words. No target exceeds twice its source;
what is cut off is shared again among the others by weight. Texts without words are never
taken. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesyard.llm.words import hash_column, small_batches

WEIGHTS = (5.0, 2.0, 1.0)
MOST_ROUNDS = 2
#: The knapsack is exact over this many words.
EXACT_WORDS = 1 << 18
PARTS = 256


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        _, at = hash_column(batch.column("text"))
        names = [x for x in batch.schema.names if x != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(np.diff(at), pa.int64())], [*names, "size"])


def count_words(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of each whole text."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
    return rows.mapInArrow(_sizes, "doc_id long, source string, size long")


def share_targets(sizes: list[int], total_share: float = 1.5, weights: tuple[float, ...] = WEIGHTS) -> list[float]:
    """Word targets of sources in their order."""
    left, open_ = total_share * sum(sizes), [i for i, n in enumerate(sizes) if n]
    targets = [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i % len(weights)] for i in open_)
        fair = {i: left * weights[i % len(weights)] / weight for i in open_}
        full = [i for i in open_ if fair[i] > MOST_ROUNDS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MOST_ROUNDS * sizes[i]) if full else fair[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def knapsack(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length, at most `free`, make the largest sum up to `budget`.

    `reached[s]` is the index of the last length that a way to the sum s needed.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached = np.full(budget + 1, -1, np.int64)
    reached[0] = 0
    for i in np.flatnonzero((free > 0) & (lengths <= budget)):
        length, most = int(lengths[i]), int(free[i])
        before, step, bundle = reached >= 0, 1, most
        used = np.where(before, 0, most + 1)
        while bundle > 0 and min(step, bundle) * length <= budget:
            step = min(step, bundle)
            moved = used[: -step * length] + step
            used[step * length :] = np.minimum(used[step * length :], moved)
            bundle -= step
            step *= 2
        reached[(used <= most) & ~before] = i
        if reached[-1] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at > 0:
        taken[reached[at]] += 1
        at -= int(lengths[reached[at]])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to `budget`,
    or as near below it as can be found. `lengths` are sorted.

    Budgets up to EXACT_WORDS are met as nearly as documents allow. Of larger ones, the same
    share of every length is taken first, leaving room for twenty of the longest. Knapsacks in
    coarser units then combine long documents, and short ones follow while they fit. In the
    end, the shortest are given back as far as an exact knapsack can take them again.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    room = max(EXACT_WORDS, 20 * int(lengths[-1]))
    taken = np.floor(counts * (max(0, budget - room) / total)).astype(np.int64)
    rest = budget - int((taken * lengths).sum())
    long = (2 * lengths > EXACT_WORDS) | (np.arange(len(lengths)) >= len(lengths) - 64)
    while rest > EXACT_WORDS:
        unit = -(-rest // EXACT_WORDS)
        free = np.where(long, counts - taken, 0)
        rounded = [knapsack(x, free, rest // unit) for x in (np.maximum(lengths // unit, 1), -(-lengths // unit))]
        more = max(rounded, key=lambda x: (x * lengths).sum() if (x * lengths).sum() <= rest else 0)
        if not 0 < (more * lengths).sum() <= rest:
            more = 1 * (np.arange(len(lengths)) == np.flatnonzero((free > 0) & (lengths <= rest)).max(initial=-1))
            if not more.any():
                break
        taken += more
        rest -= int((more * lengths).sum())
    for i in np.flatnonzero(~long)[::-1]:
        more = min(int(counts[i] - taken[i]), max(0, rest - EXACT_WORDS // 2) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    if rest > EXACT_WORDS:
        return taken
    for i in np.flatnonzero((taken > 0) & (lengths <= EXACT_WORDS)):
        back = min(int(taken[i]), (EXACT_WORDS - rest) // int(lengths[i]))
        taken[i] -= back
        rest += back * int(lengths[i])
    return taken + knapsack(lengths, counts - taken, rest)


def _fit(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("size").reset_index(drop=True)
    target, words = float(frame["target"].iloc[0]), int(frame["source_size"].iloc[0])
    rounds = min(MOST_ROUNDS, int(target // words))
    lengths, counts = frame["size"].to_numpy(np.int64), frame["documents"].to_numpy(np.int64)
    extra = fit_budget(lengths, counts, round(target) - rounds * words) if rounds < MOST_ROUNDS else 0 * counts
    return pd.DataFrame({"source": frame["source"], "size": lengths, "rounds": rounds, "extra": extra})


def mix(sizes: DataFrame, seed: int = 42, total_share: float = 1.5) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document of `sizes`,
    a saved table of (doc_id, source, size).

    The sources' totals come to the driver: one number for each source.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").isNull(), "source").collect()
    targets = share_targets([x["n"] for x in totals], total_share)
    rows = [(x["source"], x["n"], t) for x, t in zip(totals, targets)]
    sources = spark.createDataFrame(rows, "of_source string, source_size long, target double")

    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS)).alias("part")
    parts = sizes.where("size > 0").groupBy("source", "size", part).agg(F.count("*").alias("documents"))
    lengths = parts.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    lengths = lengths.join(sources, same_source).drop("of_source")
    chosen = lengths.groupBy("source").applyInPandas(_fit, "source string, size long, rounds long, extra long")

    # Documents of one length are taken in seeded order. The order is cut into parts whose
    # sizes are known, so that no task ranks all documents of a frequent length.
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = parts.withColumn("before", F.coalesce(F.sum("documents").over(before), F.lit(0))).alias("p")
    chosen = chosen.alias("c")
    plan = plan.join(chosen, F.col("p.source").eqNullSafe(F.col("c.source")) & (F.col("p.size") == F.col("c.size")))
    plan = plan.select(F.col("p.source").alias("p_source"), F.col("p.size").alias("p_size"), F.col("part").alias("p_part"), "rounds", (F.col("extra") - F.col("before")).alias("quota"), "documents")
    keyed = sizes.withColumn("part", part)
    match = F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")) & (F.col("part") == F.col("p_part"))
    placed = keyed.join(plan, match, "left").drop("p_source", "p_size", "p_part")
    cut = (F.col("quota") > 0) & (F.col("quota") < F.col("documents"))
    order = Window.partitionBy("source", "size", "part", F.when(~cut | cut.isNull(), F.xxhash64("doc_id"))).orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    rank = F.when(cut, F.row_number().over(order)).otherwise(F.lit(1))
    copies = F.coalesce(F.col("rounds") + (rank <= F.col("quota")).cast("long"), F.lit(0))
    mixed = placed.withColumn("copies", copies).join(sources, same_source, "left")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies")
