"""Split texts into words and hash the words, whole columns at a time.

A word is a maximal run of bytes of one class in the UTF-8 text after A-Z are
lower-cased. Both classes used here cut only at ASCII bytes, so byte runs and
character runs are the same. Hashes are 64 bits wide, depend on the word alone and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Words end at a space or at tab, line feed, vertical tab, form feed, carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Words are runs of digits, letters a-z and characters outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18


def _powers(base: int) -> np.ndarray:
    powers = np.full(_PIECE + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers whose output bits look independent."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in lower-cased bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def fold(data) -> np.ndarray:
    """The bytes with A-Z lower-cased and all others kept."""
    return _FOLD[np.frombuffer(data, dtype=np.uint8)]


def _hash_piece(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(data, word_bytes)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts]), starts


def _hash_long_word(data: np.ndarray) -> np.ndarray:
    """The hash of one word longer than a piece, equal to what a longer table would give."""
    total, shift = 0, 1
    for at in range(0, len(data), _PIECE):
        part = data[at : at + _PIECE].astype(np.uint64) + np.uint64(1)
        total += int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * shift
        shift = shift * pow(_BASE, _PIECE, 1 << 64) % (1 << 64)
    return mix(np.array([total % (1 << 64)], dtype=np.uint64))


def hash_words(data, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start byte of every word in a UTF-8 buffer, in order.

    Works through the buffer in pieces that end between words, so memory beyond the
    result stays small however long the buffer is.
    """
    data = fold(data)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~word_bytes[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data):
                    gaps = np.flatnonzero(~word_bytes[data[end : end + _PIECE]])
                    if len(gaps):
                        end += int(gaps[0])
                        break
                    end = min(end + _PIECE, len(data))
                hashes.append(_hash_long_word(data[at:end]))
                starts.append(np.array([at]))
                at = end
                continue
        found, where = _hash_piece(data[at:end], word_bytes)
        hashes.append(found)
        starts.append(where + at)
        at = end
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def text_buffer(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of a column in one buffer, each followed by a line feed, and the start
    of each text with the buffer's length at the end. Nulls are empty texts."""
    texts = [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=offsets[1:])
    return b"\n".join([*texts, b""]), offsets


def hash_column(column: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words begin (one more
    entry than texts)."""
    data, offsets = text_buffer(column)
    hashes, starts = hash_words(data, word_bytes)
    return hashes, np.searchsorted(starts, offsets)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `most_bytes` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        blocks = np.cumsum(lengths.astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
