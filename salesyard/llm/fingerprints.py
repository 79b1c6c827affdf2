"""Near duplicates by SimHash fingerprints that differ in a few of their 64 bits.

A text's fingerprint has a bit set if more than half of its word shingles have that bit set
in their hash. All distinct fingerprints are compared, tile by tile:

1. A tile holds the fingerprints that have equal numbers of ones in each quarter of their
   bits. Each differing bit changes one of these numbers by one, so two tiles whose numbers
   differ by more than the radius in all hold no link, and are never brought together.
2. Tiles are packed into arrays of up to about PACK fingerprints and sent to the tiles near
   them. Tasks compare two arrays at a time by exclusive-or and bit counts.
3. A comparison returns as few links as connect what it found, so that groups with very many
   members do no harm. Connected components of the links are the groups.

Texts without words, or null, have fingerprint zero, which is linked like any other. Rows
without doc_id take part and get the least doc_id of their group. An empty table gives no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesyard.llm.components import components
from salesyard.llm.shared import saved
from salesyard.llm.words import SPACED, fold, small_batches, text_buffer, word_spans

SEED = 42
QUARTERS = 4
PACK = 2048
_HASHED_AT_ONCE = 1 << 16
_COMPARED_AT_ONCE = 512


def simhash(column: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """The fingerprint of each text. A text with fewer words than a shingle has one shingle
    of all its words. Shingles are lower-cased words (A-Z only) joined by single spaces."""
    data, offsets = text_buffer(column)
    data = fold(data)
    starts, ends = word_spans(data, SPACED)
    at = np.searchsorted(starts, offsets)
    kept = SPACED[data]
    kept[ends] = True
    data[ends] = 32
    joined = data[kept].tobytes()
    begins = np.append(0, np.cumsum(ends - starts + 1))

    words = np.diff(at)
    owner = np.repeat(np.arange(len(words)), words)
    number = np.arange(len(owner)) - at[owner]
    first = np.flatnonzero((number + shingle_words <= words[owner]) | (number == 0))
    owner = owner[first]
    last = begins[np.minimum(first + shingle_words, at[owner + 1])] - 1
    first = begins[first]

    ones = np.zeros((len(words), 64), np.int64)
    for i in range(0, len(first), _HASHED_AT_ONCE):
        piece = slice(i, i + _HASHED_AT_ONCE)
        spans = zip(first[piece].tolist(), last[piece].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, where = np.unique(owner[piece], return_index=True)
        ones[texts] += np.add.reduceat(bits, where, axis=0, dtype=np.int64)
    over_half = 2 * ones > np.bincount(owner, minlength=len(words))[:, None]
    return np.packbits(over_half, axis=1, bitorder="little").view("<u8").ravel()


def _sign(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = simhash(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return sign


def _tile(fingerprint: Column, radius: int) -> Column:
    """The numbers of ones in the quarters as one number. Each has `radius` of room below and
    above, so that adding a difference never carries over to the next one."""
    bits = 64 // QUARTERS
    ones = [F.bit_count(F.shiftrightunsigned(fingerprint, i * bits).bitwiseAND((1 << bits) - 1)) for i in range(QUARTERS)]
    return sum(((x + radius) * _step(radius) ** i for i, x in enumerate(ones)), F.lit(0)).cast("int")


def _step(radius: int) -> int:
    return 64 // QUARTERS + 1 + 2 * radius


def _differences(radius: int) -> list[int]:
    """From a tile to itself and to every later tile within the radius."""
    near = [x for x in itertools.product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, x)) <= radius]
    steps = (sum(d * _step(radius) ** i for i, d in enumerate(x)) for x in near)
    return sorted(x for x in steps if x >= 0)


def spanning_links(left: np.ndarray, right: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than `count` links that connect the same of `count` nodes as the given ones do."""
    root = np.arange(count)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    tied = np.flatnonzero(root != np.arange(count))
    return tied, root[tied]


def links(own: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of two arrays which differ in few enough bits."""
    for i, j in itertools.product(range(0, len(own), _COMPARED_AT_ONCE), range(0, len(others), _COMPARED_AT_ONCE)):
        a, b = own[i : i + _COMPARED_AT_ONCE], others[j : j + _COMPARED_AT_ONCE]
        left, right = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
        if len(left):
            both = np.concatenate([a, b])
            left, right = spanning_links(left, right + len(a), len(both))
            yield both[left], both[right]


def _compare(radius: int):
    """Rows come sorted by tile and pack, each tile's own array first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            found = []
            lists = batch.column("fingerprints")
            values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            heads = np.flatnonzero(batch.column("own").to_numpy(zero_copy_only=False))
            # Up to the first head, the batch goes on with the tile of the one before it.
            for head, until in zip([None, *heads.tolist()], [*heads.tolist(), batch.num_rows]):
                start = 0 if not head else int(ends[head - 1])
                if head is not None:
                    own = values[start : ends[head]].copy()
                found += links(own, values[start : ends[until - 1] if until else 0], radius)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["node", "to"])

    return compare


def find_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(node, to): links that connect all distinct fingerprints within the radius."""
    tiled = fingerprints.select("fingerprint", _tile(F.col("fingerprint"), radius).alias("tile"))
    # At most 17 ** 4 tiles exist, however many fingerprints there are.
    sizes = F.broadcast(saved(tiled.groupBy("tile").agg(F.ceil(F.count("*") / PACK).cast("int").alias("packs")), "tile-sizes"))
    dealt = tiled.join(sizes, "tile").withColumn("pack", F.pmod(F.xxhash64("fingerprint"), "packs").cast("int"))
    packed = saved(dealt.groupBy("tile", "pack").agg(F.collect_list("fingerprint").alias("fingerprints")), "tiles")

    sent = packed.select("fingerprints", F.col("tile").alias("from"), F.col("pack").alias("from_pack"), F.explode(F.lit(_differences(radius))).alias("step"))
    sent = sent.withColumn("tile", F.col("from") + F.col("step")).join(sizes, "tile")
    sent = sent.withColumn("pack", F.explode(F.sequence(F.lit(0), F.col("packs") - 1))).where("step > 0 or pack >= from_pack")
    sent = sent.select("tile", "pack", "fingerprints", F.expr("step = 0 and pack = from_pack").alias("own"))
    near = sent.repartition("tile", "pack").sortWithinPartitions("tile", "pack", F.desc("own"))
    return near.mapInArrow(_compare(radius), "node long, to long")


def similar_fingerprints(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: its fingerprint as 64 bits and
    the least doc_id that links lead to, its own included."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(documents.mapInArrow(_sign(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")

    group = components(find_links(distinct, radius))
    rooted = distinct.join(group, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("to", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return signed.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
