"""Exact deduplication through a sharded index of live text digests.

A text's digest is the SHA-256 of its UTF-8 bytes after A-Z are lower-cased. Digests are
dealt to shards by their first bytes. A shard is one row: a cuckoo filter of 16-bit
fingerprints and, beside it, the stored digests with the largest doc_id and the number of
documents of each. An incoming digest that the filter doesn't know is new and is stored
at once; a hit is compared with the stored digests. A filter that overflows is built anew
at twice the size from the stored digests. Digests can also be deleted.

Null texts count as empty. Documents without doc_id belong to their group but stay only
if no document of the group has an id. An empty table gives an empty index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import with_columns

SLOTS = 4
MOST_MOVES = 200
KEYS_PER_SHARD = 50_000

INDEX = "shard long, slots binary, digests binary, keep_ids binary, copies binary"
_NO_ID = np.iinfo(np.int64).min


class CuckooFilter:
    """Approximate set of digests with deletion; each has two buckets of four slots."""

    def __init__(self, buckets: int = 1024, slots: bytes | None = None):
        flat = np.zeros(buckets * SLOTS, np.uint16) if slots is None else np.frombuffer(slots, np.uint16)
        self.table = flat.reshape(-1, SLOTS).tolist()

    def to_bytes(self) -> bytes:
        return np.array(self.table, np.uint16).tobytes()

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & (len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.table[first] or mark in self.table[second]

    def insert(self, digest: bytes) -> bool:
        """False if the filter overflowed; it must then be rebuilt."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if 0 in self.table[bucket]:
                self.table[bucket][self.table[bucket].index(0)] = mark
                return True
        bucket = second
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            self.table[bucket][slot], mark = mark, self.table[bucket][slot]
            bucket = self._other(bucket, mark)
            if 0 in self.table[bucket]:
                self.table[bucket][self.table[bucket].index(0)] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Forget a digest that was inserted."""
        mark, first, second = self._places(digest)
        bucket = self.table[first if mark in self.table[first] else second]
        bucket[bucket.index(mark)] = 0


class Shard:
    """A filter with the digests it stands for."""

    def __init__(self, row=None):
        self.filter, self.stored = CuckooFilter(), {}
        if row is not None:
            self.filter = CuckooFilter(slots=row.slots)
            ids, copies = np.frombuffer(row.keep_ids, np.int64).tolist(), np.frombuffer(row.copies, np.int64).tolist()
            self.stored = {row.digests[32 * i : 32 * i + 32]: (ids[i], n) for i, n in enumerate(copies)}

    def add(self, digest: bytes, keep_id: int, copies: int) -> None:
        if digest in self.filter and digest in self.stored:
            best, n = self.stored[digest]
            self.stored[digest] = (max(best, keep_id), n + copies)
            return
        self.stored[digest] = (keep_id, copies)
        if not self.filter.insert(digest):
            self.rebuild()

    def rebuild(self) -> None:
        size = 2 * len(self.filter.table)
        while True:
            self.filter = CuckooFilter(size)
            if all(self.filter.insert(x) for x in self.stored):
                return
            size *= 2

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.stored.pop(digest, None):
            self.filter.delete(digest)

    def row(self, shard: int) -> pd.DataFrame:
        values = np.array([*self.stored.values()], np.int64).reshape(-1, 2)
        columns = (shard, self.filter.to_bytes(), b"".join(self.stored), values[:, 0].tobytes(), values[:, 1].tobytes())
        return pd.DataFrame([columns], columns=["shard", "slots", "digests", "keep_ids", "copies"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        digests = [hashlib.sha256((x or b"").lower()).digest() for x in texts]
        names = [x for x in batch.schema.names if x != "_digest"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(digests, pa.binary())], [*names, "_digest"])


def with_digest(documents: DataFrame) -> DataFrame:
    """All columns and `_digest`, the SHA-256 of the normalised text."""
    return documents.mapInArrow(_digest, with_columns(documents.schema, "_digest binary"))


def _shard(shards: int):
    return F.conv(F.substring(F.hex("_digest"), 1, 15), 16, 10).cast("long") % shards


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest and record batch, so that a text with very many copies reaches
    its shard as few rows."""
    for frame in frames:
        ids = frame["doc_id"].astype("Int64").fillna(_NO_ID).astype("int64")
        groups = frame.assign(keep_id=ids, copies=1).groupby(["shard", "_digest"], sort=False)
        yield groups.agg(keep_id=("keep_id", "max"), copies=("copies", "sum")).reset_index()


def _insert(key, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    shard = Shard(next(old.itertuples(), None))
    for row in new.itertuples(index=False):
        shard.add(row[1], row[2], row[3])
    return shard.row(int(key[0]))


def _delete(key, old: pd.DataFrame, gone: pd.DataFrame) -> pd.DataFrame:
    shard = Shard(next(old.itertuples(), None))
    for digest in gone["_digest"]:
        shard.remove(digest)
    return shard.row(int(key[0]))


def shards_for(n_documents: int) -> int:
    """How many shards an index of so many documents should have."""
    return 1 + n_documents // KEYS_PER_SHARD


def empty_index(documents: DataFrame) -> DataFrame:
    return documents.sparkSession.createDataFrame([], INDEX)


def insert(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index after adding documents, given as (doc_id, _digest). `shards` stays the
    same for the life of an index."""
    new = digests.select(_shard(shards).alias("shard"), "_digest", F.col("doc_id").cast("long").alias("doc_id"))
    new = new.mapInPandas(_combine, "shard long, _digest binary, keep_id long, copies long")
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(_insert, INDEX)


def delete(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index without the given digests (a column `_digest`), whatever their copies."""
    gone = digests.select(_shard(shards).alias("shard"), "_digest").distinct()
    return index.groupBy("shard").cogroup(gone.groupBy("shard")).applyInPandas(_delete, INDEX)


def _entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids = pd.array(np.frombuffer(row.keep_ids, np.int64), dtype="Int64")
            ids[ids == _NO_ID] = pd.NA
            digests = [row.digests[i : i + 32] for i in range(0, len(row.digests), 32)]
            yield pd.DataFrame({"_digest": digests, "keep_id": ids, "group_size": np.frombuffer(row.copies, np.int64)})


def entries(index: DataFrame) -> DataFrame:
    """The live digests: (_digest, keep_id, group_size)."""
    return index.mapInPandas(_entries, "_digest binary, keep_id long, group_size long")


def resolve(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Each document with the doc_id that stays of its group, the group's size, and
    whether it is the one that stays. Rows that repeat that doc_id are all marked."""
    found = digests.join(entries(index), "_digest")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
