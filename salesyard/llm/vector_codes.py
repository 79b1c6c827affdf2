"""Vectors compressed to short codes: each part is named by the nearest entry of a codebook.

Tasks pack their vectors into chunks. Within a chunk, the parts at each position are sorted
along a Hilbert curve and cut into flat blocks of neighbours, stored with their box (least
and greatest components) and their sum. A round compares boxes with codebook entries first:
an entry is on a block's shortlist unless another one is nearer to every point the box can
hold. Blocks with one entry on the list are counted by their stored sum; the others are
compared with their shortlist in whole numbers. So the result equals that of comparing
every part with every entry.

Vectors that are null, of another size or with null or non-finite components are left out.
Vectors without id, or with a repeated one, get codes; only those with an id can start a
codebook entry, and of equal ids the lesser vector comes first. With fewer vectors than
entries, there are as many entries as vectors; an empty table gives no rows. Components
beyond `vectors.LARGEST` after scaling count as that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved
from salesyard.llm.vectors import matrix, summed, tally, whole_numbers

CHUNK = 1 << 14
BLOCK = 32
_COMPARED_AT_ONCE = 64

_CHUNKS = "vec_ids array<long>, labels array<int>, places binary, width int, points binary, low binary, high binary, sums binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their box."""
    count, axes = points.shape
    bits = max(1, min(10, 62 // axes))
    low, span = points.min(axis=0), np.maximum(np.ptp(points, axis=0), 1)
    x = list(((points - low) * ((1 << bits) - 1) // span).T)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(axes):
            upper = (x[i] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = x[0] ^ np.where(upper, below, swapped)
            if i:
                x[i] = x[i] ^ swapped
    for i in range(1, axes):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros(count, np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(count, np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turned) >> level) & 1
    return np.argsort(key, kind="stable")


def _packed(vec_ids: pa.Array, labels: pa.Array, points: np.ndarray, parts: int) -> pa.RecordBatch:
    """One chunk as one row. The last block of each position is filled up with its last
    part, which counts once."""
    count, size = points.shape
    by_part = points.astype(np.int64).reshape(count, parts, size // parts).transpose(1, 0, 2)
    places = np.stack([hilbert_order(x) for x in by_part])
    ordered = np.take_along_axis(by_part, places[:, :, None], axis=1)
    filled = np.pad(ordered, ((0, 0), (0, -count % BLOCK), (0, 0)), mode="edge").reshape(parts, -1, BLOCK, size // parts)
    sums = filled.sum(axis=2)
    sums[:, -1] -= (-count % BLOCK) * ordered[:, -1]
    width = next(w for w in (1, 2, 4) if np.abs(points).max() < 1 << (8 * w - 1))
    columns = [places.astype("<u2"), width, filled.astype(f"<i{width}"), filled.min(axis=2).astype("<i4"), filled.max(axis=2).astype("<i4"), sums.astype("<i8")]
    row = {name: [x.tobytes() if isinstance(x, np.ndarray) else x] for name, x in zip(("places", "width", "points", "low", "high", "sums"), columns)}
    lists = [pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), x) for x in (vec_ids, labels)]
    return pa.RecordBatch.from_arrays([*lists, *(pa.array(x, pa.int32() if name == "width" else pa.binary()) for name, x in row.items())], ["vec_ids", "labels", *row])


def _pack(size: int, parts: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(rows: pa.Table) -> pa.RecordBatch:
            vec_ids, labels, points = (x.combine_chunks() for x in rows.columns)
            return _packed(vec_ids, labels, matrix(points, size), parts)

        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while waiting.num_rows >= CHUNK:
                yield chunk(waiting.slice(0, CHUNK))
                waiting = waiting.slice(CHUNK)
        if waiting is not None and waiting.num_rows:
            yield chunk(waiting)

    return pack


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point in each box (rows)."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    most = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return least <= most.min(axis=1)[:, None]


def compare(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For blocks of points, each with its shortlist: the nearest entry of every point, the
    first of equally near ones, and its squared distance."""
    found = [(np.empty((0, BLOCK), np.int64),) * 2]
    for at in range(0, len(points), _COMPARED_AT_ONCE):
        block, entry = np.nonzero(listed[at : at + _COMPARED_AT_ONCE])
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        distances = np.square(points[at + block] - entries[entry][:, None]).sum(axis=2)
        least = np.minimum.reduceat(distances, starts)
        numbers = np.where(distances == least[block], entry[:, None], len(entries))
        found.append((np.minimum.reduceat(numbers, starts), least))
    return tuple(np.concatenate(x) for x in zip(*found))


def _chunks(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[dict]:
    """The columns of each chunk, with its arrays by part position."""
    wide = size // parts
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            array = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
            yield row | {
                "places": array("places", "<u2").reshape(parts, -1),
                "points": array("points", f"<i{row['width']}").reshape(parts, -1, BLOCK, wide).astype(np.int64),
                "low": array("low", "<i4").reshape(parts, -1, wide).astype(np.int64),
                "high": array("high", "<i4").reshape(parts, -1, wide).astype(np.int64),
                "sums": array("sums", "<i8").reshape(parts, -1, wide),
            }


def _sum_entries(codebooks: np.ndarray, size: int):
    """For each codebook entry, the sum of its parts and how many they are."""
    parts, entries, wide = codebooks.shape

    def one(chunk: dict) -> np.ndarray:
        total = np.zeros((parts, entries, wide + 1), np.int64)
        blocks = chunk["points"].shape[1]
        counts = np.full(blocks, BLOCK)
        counts[-1] -= blocks * BLOCK - chunk["places"].shape[1]
        for part, entries_here in enumerate(codebooks):
            listed = shortlists(chunk["low"][part], chunk["high"][part], entries_here)
            settled = listed.sum(axis=1) == 1
            np.add.at(total[part], listed[settled].argmax(axis=1), np.column_stack([chunk["sums"][part][settled], counts[settled]]))
            points = chunk["points"][part][~settled]
            found, _ = compare(points, listed[~settled], entries_here)
            real = np.arange(BLOCK) < counts[~settled][:, None]
            added = np.column_stack([points[real], np.ones(np.count_nonzero(real), np.int64)])
            np.add.at(total[part], found[real], added)
        return total.ravel()

    return lambda batches: summed(map(one, _chunks(batches, size, parts)))


def _encode(codebooks: np.ndarray, size: int):
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size, parts):
            count = chunk["places"].shape[1]
            codes, errors = np.empty((count, parts), np.uint8), np.zeros(count, np.int64)
            for part, entries in enumerate(codebooks):
                listed = shortlists(chunk["low"][part], chunk["high"][part], entries)
                found, distances = compare(chunk["points"][part], listed, entries)
                codes[chunk["places"][part], part] = found.ravel()[:count]
                errors[chunk["places"][part]] += distances.ravel()[:count]
            packed = pa.BinaryArray.from_buffers(pa.binary(), count, [None, pa.py_buffer(np.arange(0, codes.size + 1, parts, dtype=np.int32)), pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([chunk["vec_ids"].values, chunk["labels"].values, packed, pa.array(errors)], ["vec_id", "label", "code", "error"])

    return encode


def compress(vectors: DataFrame, entries: int = 64, rounds: int = 2, scale: int = 256, size: int = 64, parts: int = 16) -> tuple[DataFrame, list[list[list[int]]]]:
    """(vec_id, label, code, error) of every usable vector, and the codebook of each part.

    Components are multiplied by `scale` and rounded down. A code has one byte for each
    part: the number of the nearest of up to 256 entries. `error` is the squared distance
    between a vector and what its code stands for. Codebooks start as the parts of the
    vectors with the least ids. Each round moves every entry to the mean of its parts,
    rounded down; unused entries stay.
    """
    whole = whole_numbers(F.col("embedding"), scale, size).alias("point")
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), whole).where("point is not null")
    first = points.where("vec_id is not null").orderBy("vec_id", "point").limit(entries).collect()
    if not first:
        return points.selectExpr("vec_id", "label", "binary('') as code", "0L as error").limit(0), []
    chunks = saved(points.mapInArrow(_pack(size, parts), _CHUNKS), "vector-chunks")

    wide = size // parts
    codebooks = np.array([x["point"] for x in first], np.int64).reshape(-1, parts, wide).transpose(1, 0, 2)
    for _ in range(rounds):
        totals = tally(chunks.mapInArrow(_sum_entries(codebooks, size), "slot long, amount long"), codebooks.size // wide * (wide + 1))
        moved = [totals[at : at + wide + 1] for at in range(0, len(totals), wide + 1)]
        kept = codebooks.reshape(-1, wide).tolist()
        codebooks = np.array([[x // n for x in sums] if n else old for (*sums, n), old in zip(moved, kept)], np.int64).reshape(codebooks.shape)
    return chunks.mapInArrow(_encode(codebooks, size), "vec_id long, label int, code binary, error long"), codebooks.tolist()
