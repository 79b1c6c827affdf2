"""Language identification with unigrams summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces of the product of
their probabilities, which a forward pass over its bytes computes for many words at once.
Pieces and words may have any length.
A text's language is the one that makes its words likeliest.

Words are runs of letters a-z (after A-Z are lower-cased) and characters outside ASCII,
with the space before them. Null texts and texts without any letter get the language
`und` and score 0. Ties go to the language that sorts first. Texts without a language
teach nothing; without any training text, all texts are `und`.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import with_columns
from salesyard.llm.words import fold, mix, small_batches, text_buffer, word_spans

UNDETERMINED = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True

#: Longer words are first cut where no piece reaches across, which leaves every sum as it is.
LONG_WORD = 64
#: Sums are scaled up again after this many bytes, before they get too small for a double.
RESCALE = 32
#: Bytes of words that one forward pass takes at once, single longer words apart.
BLOCK = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[a-z\x80-\xff]+")


def read_pieces(path: str) -> list[bytes]:
    """The distinct lower-case pieces of the vocabulary that can occur in a word with the
    space before it, and all single bytes of such words."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
    return sorted({x for x in pieces if re.fullmatch(rb" ?[a-z\x80-\xff]*", x) and x} | {bytes([i]) for i in [32, *np.flatnonzero(LETTERS)]})


class Pieces:
    """Finds the pieces of any length that end at given bytes, for many places at once.

    Besides the pieces, the tables hold all their endings, so that a search going backwards
    from a place stops as soon as no longer piece can end there.
    """

    def __init__(self, pieces: list[bytes]):
        self.count, self.longest = len(pieces), max(map(len, pieces))
        endings = {x[i:] for x in pieces for i in range(1, len(x))}
        entries = [*pieces, *sorted(endings.difference(pieces))]
        hashes = np.array([self._hash(x) for x in entries], np.uint64)
        self.tables = []
        left = np.arange(len(entries))
        while len(left):
            bits = np.uint64(62 - len(left).bit_length())
            slots = self._slots(hashes[left], len(self.tables), bits)
            _, first = np.unique(slots, return_index=True)
            size = 1 << (64 - int(bits))
            keys, numbers = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            keys[slots[first]], numbers[slots[first]] = hashes[left[first]], left[first] + 1
            self.tables.append((bits, keys, numbers))
            left = np.delete(left, first)

    @staticmethod
    def _hash(piece: bytes) -> int:
        total = 0
        for byte in reversed(piece):
            total = (total + byte + 1) * int(_BASE) % (1 << 64)
        return total

    @staticmethod
    def _slots(hashes: np.ndarray, table: int, bits: np.uint64) -> np.ndarray:
        return (mix(hashes) * np.uint64(2 * table + 1)) >> bits

    def ending(self, places: int, byte_before) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the places where a piece of that length ends and 1 + its number.

        `byte_before(places, n)` gives the n-th byte before each place; before the first
        byte of a word it gives 0, which no piece holds.
        """
        alive, hashes = np.arange(places), np.zeros(places, np.uint64)
        for size in range(1, self.longest + 1):
            hashes = (hashes + byte_before(alive, size) + np.uint64(1)) * _BASE
            found = np.zeros(len(alive), np.int32)
            for i, (bits, keys, numbers) in enumerate(self.tables):
                slots = self._slots(hashes, i, bits)
                found += np.where(keys[slots] == hashes, numbers[slots], 0)
            there = np.flatnonzero(found)
            alive, hashes, found = alive[there], hashes[there], found[there]
            if not len(alive):
                return
            whole = found <= self.count
            yield size, alive[whole], found[whole]


def forward(words: np.ndarray, lengths: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language.

    `words` holds a word's bytes in each row; `chances` has a row for each piece after a
    first row of zeros, and a column for each language. Only as many of the last sums are
    kept as the longest piece has bytes.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    columns = np.vstack([np.zeros((1, len(order)), np.uint64), words[order].T.astype(np.uint64)])
    result, scale = np.zeros((2, len(lengths), chances.shape[1]))
    sums = [np.ones_like(result)]
    for end in range(1, int(lengths.max(initial=0)) + 1):
        active = int(np.searchsorted(-lengths, -end, side="right"))
        total = np.zeros((active, chances.shape[1]))
        for size, there, found in pieces.ending(active, lambda places, n: columns[max(end + 1 - n, 0), places]):
            total[there] += sums[-size][there] * chances[found]
        done = int(np.searchsorted(-lengths, -end, side="left"))
        result[done:active] = np.log(total[done:active]) + scale[done:active]
        sums = [*sums[-pieces.longest + 1 :], total]
        if end % RESCALE == 0:
            scale[:active] += np.log(total)
            sums = [x[:active] / total for x in sums]
    unsorted = np.empty_like(result)
    unsorted[order] = result
    return unsorted


def forward_long(word: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """What `forward` gives for one word, faster for a word of thousands of bytes."""
    sums = np.ones((len(word) + 1, chances.shape[1]))
    scale = np.zeros(chances.shape[1])
    padded = np.append(word, np.uint8(0)).astype(np.uint64)
    for at in range(0, len(word), 1 << 16):
        places = min(1 << 16, len(word) - at)
        found = [(there, np.full(len(there), size), numbers) for size, there, numbers in pieces.ending(places, lambda x, n: padded[np.maximum(at + x + 1 - n, -1)])]
        there, sizes, numbers = map(np.concatenate, zip(*found))
        order = np.argsort(there, kind="stable")
        sizes, numbers = sizes[order], numbers[order]
        bounds = np.searchsorted(there[order], np.arange(places + 1)).tolist()
        for end, a, b in zip(range(at + 1, at + places + 1), bounds, bounds[1:]):
            sums[end] = (sums[end - sizes[a:b]] * chances[numbers[a:b]]).sum(axis=0)
            if end % RESCALE == 0:
                last = sums[end].copy()
                scale += np.log(last)
                sums[max(0, end - pieces.longest) : end + 1] /= last
    return np.log(sums[-1]) + scale


def _free_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Places inside the given words that no piece reaches across: all segmentations cut
    there, so the parts' probabilities multiply to that of the word."""
    bytes_at = np.concatenate([np.arange(a, b) for a, b in zip(starts.tolist(), ends.tolist())])
    crossed = np.zeros(len(bytes_at) + 1, np.int32)
    for at in range(0, len(bytes_at), BLOCK):
        block = bytes_at[at : at + BLOCK]
        for size, there, _ in pieces.ending(len(block), lambda places, n: data[np.maximum(block[places] + 1 - n, 0)]):
            crossed[at + there + 2 - size] += 1
            crossed[at + there + 1] -= 1
    return np.setdiff1d(bytes_at[np.cumsum(crossed)[:-1] == 0], starts)


def split_words(text: bytes, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes after one space, and start and end of every word there with the space
    before it. Words over LONG_WORD bytes come in parts."""
    folded = fold(b" " + text)
    starts, ends = word_spans(folded, LETTERS)
    starts = starts - 1
    folded[starts] = 32
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        cuts = _free_cuts(folded, starts[long], ends[long], pieces)
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return folded, starts, ends


def _distinct(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every distinct word, and for every word which of these it equals."""
    order = np.argsort(-lengths, kind="stable")
    first, sizes, key = starts[order], -lengths[order], np.zeros(len(starts), np.uint64)
    for i in range(int(lengths.max(initial=0))):
        own = int(np.searchsorted(sizes, -i, side="left"))
        key[:own] = (key[:own] + data[first[:own] + i] + np.uint64(1)) * _BASE
    _, places, which = np.unique(key, return_index=True, return_inverse=True)
    unsorted = np.empty_like(which)
    unsorted[order] = which
    return order[places], unsorted


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, languages: list[str], pieces: list[bytes], chances: np.ndarray):
        self.languages, self.pieces = languages, Pieces(pieces)
        self.chances = np.vstack([np.zeros((1, len(languages))), chances])

    def _log_chances(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language, words of like length together."""
        logs = np.zeros((len(starts), len(self.languages)))
        order, at = np.argsort(-lengths, kind="stable"), 0
        while at < len(order):
            width = int(lengths[order[at]])
            if width > 16 * LONG_WORD:
                start = starts[order[at]]
                logs[order[at]] = forward_long(data[start : start + width], self.pieces, self.chances)
                at += 1
                continue
            part = order[at : at + max(1, BLOCK // width)]
            rows = data.take(starts[part][:, None] + np.arange(width), mode="clip")
            logs[part] = forward(rows, lengths[part], self.pieces, self.chances)
            at += len(part)
        return logs

    def score(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the total likelihood."""
        data, at = text_buffer(column)
        names, scores = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if not self.languages:
            return names.tolist(), scores
        spaced, starts, ends = split_words(data, self.pieces)
        if not len(starts):
            return names.tolist(), scores
        first, which = _distinct(spaced, starts, ends - starts)
        logs = self._log_chances(spaced, starts[first], (ends - starts)[first])
        text = np.searchsorted(at, starts, side="right") - 1
        totals = np.stack([np.bincount(text, x[which], len(column)) for x in logs.T], axis=1)
        best = totals.argmax(axis=1)
        shares = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        for i in np.unique(text).tolist():
            part = data[at[i] : at[i + 1]]
            if any(map(str.isalpha, part.decode())):
                names[i], scores[i] = self.languages[best[i]], shares[i]
        return names.tolist(), scores


def _cut(word: bytes, known: dict[bytes, int], longest: int) -> Iterator[int]:
    """The numbers of the pieces of a word, always taking the longest that fits."""
    at = 0
    while at < len(word):
        end = next(e for e in range(min(len(word), at + longest), at, -1) if word[at:e] in known)
        yield known[word[at:end]]
        at = end


def _count_pieces(path: str):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {x: i for i, x in enumerate(read_pieces(path))}
        longest = max(map(len, known))
        counts = Counter()
        for frame in frames:
            words = Counter()
            for language, text in zip(frame["lang"], frame["text"]):
                words.update((language, x) for x in _WORD.findall(text.encode().lower()))
            for (language, word), n in words.items():
                for piece in _cut(b" " + word, known, longest):
                    counts[language, piece] += n
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "piece", "n"])

    return count


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def train(documents: DataFrame, path: str | None = None, sample: int = 4000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from documents with `text` and `lang`, at most about `sample` of each language.

    Words of the sample are cut greedily into the longest pieces, which are counted by
    language. The counts come to the driver: at most vocabulary times languages.
    """
    path = path or vocabulary_path()
    known = documents.where("text is not null and lang is not null").select("lang", "text")
    sizes = {x["lang"]: x["n"] for x in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    picked = known.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=1)
    counts = picked.mapInPandas(_count_pieces(path), "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages, pieces = sorted(set(counts["lang"])), read_pieces(path)
    table = np.full((len(pieces), len(languages)), smoothing)
    np.add.at(table, (counts["piece"].to_numpy(int), [languages.index(x) for x in counts["lang"]]), counts["n"].to_numpy(float))
    return LanguageModel(languages, pieces, table / table.sum(axis=0))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns, `lang_pred` and `lang_score`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            names, scores = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "lang_score"])

    return documents.mapInArrow(score, with_columns(documents.schema, "lang_pred string, lang_score double"))
