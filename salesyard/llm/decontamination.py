"""Find benchmark passages in documents by winnowing.

Of every `SPAN - K + 1` neighbouring word K-grams, winnowing keeps those with the least
hash. Two texts that share at least SPAN words in a row therefore keep a common K-gram.
Documents are matched with the benchmark on kept K-grams, and each match is extended word
by word to the full windows of SPAN words around it. Benchmark items with fewer than SPAN
words count as one window of all their words and are matched whole.

Words are runs of letters, digits and characters outside ASCII, after A-Z are lower-cased,
and are compared by 64-bit hashes. Null and empty texts have no words and match nothing.
The benchmark is a stated set of passages, sent to the executors in blocks of bounded
size; a large benchmark takes more blocks, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.words import ALPHANUMERIC, hash_column, mix, small_batches

SPAN = 13
K = 8
BLOCK_CHARACTERS = 32 << 20

_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; the last k - 1 positions have none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(total)


def winnow(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept K-grams of texts whose words begin at `at`."""
    found = grams(words, K)
    if not len(found):
        return np.empty(0, np.int64), found
    crossing = (at[1:-1, None] - np.arange(1, K)).ravel()
    found[crossing[(crossing >= 0) & (crossing < len(found))]] = _MOST
    width = SPAN - K + 1
    padded = np.full(len(found) + 2 * (width - 1), _MOST)
    padded[width - 1 : width - 1 + len(found)] = found
    least = padded[: len(padded) - width + 1].copy()
    for i in range(1, width):
        np.minimum(least, padded[i : i + len(least)], out=least)
    highest = least[: len(found)].copy()
    for i in range(1, width):
        np.maximum(highest, least[i : i + len(found)], out=highest)
    kept = np.flatnonzero((highest == found) & (found != _MOST))
    return kept, found[kept]


class Passages:
    """The words of a block of benchmark items, with their kept K-grams in sorted order."""

    def __init__(self, ids: list, texts: list):
        self.ids = ids
        self.words, self.at = hash_column(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.diff(self.at)
        positions, hashes = winnow(self.words, self.at)
        item = np.searchsorted(self.at, positions, side="right") - 1
        order = np.argsort(hashes[sizes[item] >= SPAN], kind="stable")
        self.positions = positions[sizes[item] >= SPAN][order]
        self.hashes = hashes[sizes[item] >= SPAN][order]
        self.short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < SPAN)]).tolist():
            items = np.flatnonzero(sizes == size)
            whole = np.array([grams(self.words[a : a + size], size)[0] for a in self.at[items]], np.uint64)
            order = np.argsort(whole, kind="stable")
            self.short[size] = (whole[order], items[order])


def _pairs(sorted_: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with wanted[i] == sorted_[j]."""
    first = np.searchsorted(sorted_, wanted)
    present = np.flatnonzero(sorted_[np.minimum(first, len(sorted_) - 1)] == wanted) if len(sorted_) else np.empty(0, np.int64)
    first = first[present]
    n = np.searchsorted(sorted_, wanted[present], side="right") - first
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(present, n), np.repeat(first, n) + within


def find_windows(words: np.ndarray, at: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and item of every window of the passages that occurs in the texts."""
    found = []
    kept, hashes = winnow(words, at)
    i, j = _pairs(passages.hashes, hashes)
    p, q = kept[i], passages.positions[j]
    text = np.searchsorted(at, p, side="right") - 1
    item = np.searchsorted(passages.at, q, side="right") - 1
    reach = SPAN - K
    same = np.zeros((SPAN + reach, len(p)), bool)
    for row, step in enumerate(range(-reach, SPAN)):
        inside = (p + step >= at[text]) & (p + step < at[text + 1]) & (q + step >= passages.at[item]) & (q + step < passages.at[item + 1])
        same[row, inside] = words[p[inside] + step] == passages.words[q[inside] + step]
    for back in range(reach + 1):
        whole = same[reach - back : reach - back + SPAN].all(axis=0)
        found.append((p[whole] - back, np.full(whole.sum(), SPAN), item[whole]))
    for size, (whole, items) in passages.short.items():
        here = grams(words, size)
        i, j = _pairs(whole, here)
        inside = np.searchsorted(at, i, side="right") == np.searchsorted(at, i + size - 1, side="right")
        found.append((i[inside], np.full(inside.sum(), size), items[j[inside]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def union(spans: list[dict]) -> list[dict]:
    """The same words in disjoint spans, in order."""
    joined = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    return joined


def _scan(block: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = block.value
        for batch in small_batches(batches, "text"):
            words, at = hash_column(batch.column("text"), ALPHANUMERIC)
            start, length, item = find_windows(words, at, passages)
            text = np.searchsorted(at, start, side="right") - 1
            hits = [{"spans": x, "items": y} for x, y in zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist())]
            for n, a, size, k in zip(text.tolist(), (start - at[text]).tolist(), length.tolist(), item.tolist()):
                hits[n]["spans"].append({"start": a, "end": a + size})
                hits[n]["items"].append(passages.ids[k])
            changed = {
                "_spans": pa.array([union(x["spans"]) for x in hits], batch.schema.field("_spans").type),
                "_items": pa.array([sorted(set(x["items"])) for x in hits], pa.list_(pa.string())),
                "_words": pa.array(np.diff(at), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([changed.get(x, batch.column(x)) for x in batch.schema.names], batch.schema.names)

    return scan


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, read one after another."""
    ids, texts, characters = [], [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        characters += len(text or "")
        if characters >= BLOCK_CHARACTERS:
            yield Passages(ids, texts)
            ids, texts, characters = [], [], 0
    yield Passages(ids, texts)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of `documents` and `_words`, the number of words; `_spans`, the runs of
    words inside benchmark windows; `_items`, the ids of the items found, sorted."""
    empty = {"_words": "0L", "_spans": "cast(array() as array<struct<start: long, end: long>>)", "_items": "cast(array() as array<string>)"}
    found = documents.withColumns({name: F.expr(value) for name, value in empty.items()})
    for passages in _blocks(benchmark):
        found = found.mapInArrow(_scan(documents.sparkSession.sparkContext.broadcast(passages)), found.schema)
    return found


def judge(found: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Adds `_hit`, the number of words inside benchmark windows, and `_contaminated`: at
    least that share of the words is hit."""
    found = found.withColumn("_hit", F.aggregate("_spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start))
    return found.withColumn("_contaminated", (F.col("_hit") > 0) & (F.col("_hit") * F.lit(1 / least_share) >= F.col("_words")))
