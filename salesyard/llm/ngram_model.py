"""Word bigram model with interpolated modified Kneser-Ney smoothing, and text scores.

The model grows with the corpus, so no machine ever holds all of it. Texts are packed into
blocks. A block asks for exactly the bigrams and words it contains, as sorted arrays of
word hashes; shards add up what all blocks counted and answer each block in the order it
asked. A worker maps the answers of one block at a time into memory and scores its texts.

1. `_pack`: blocks with their distinct words and the texts as numbers of those words.
2. `_ask_bigrams`, `_count_bigrams`: counts of bigrams; for each word how often it occurs
   and how many words follow it once, twice, and more often.
3. `_ask_words`, `_count_words`: how many different words each word follows.
4. `_score`: log probabilities of every text.

Bigrams lie in the shard of their first word. Words with a share of over HOT of all tokens
have very many followers and are spread over all shards by the second word; there are at
most 1 / HOT of them, and the start of a text is treated like them. A text is its words and one end; what follows the end of a text is
not counted. Null and empty texts consist of the end alone. Without training texts every
text has probability 1.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved
from salesyard.llm.words import SPACED, hash_column, small_batches

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 2_000_000
HOT = 0.002

#: Word numbers have 40 bits; these two stand for the end of a text and for what precedes it.
END, START = 0, 1

_BLOCK = "doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, hits binary, stream binary"
_ANSWERS = "kind string, receiver long, shard int, first binary, second binary"


def _planes(values: np.ndarray, width: int) -> bytes:
    """Numbers below 256 ** width, byte by byte, compressed. Most high bytes are alike."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T), 1)


def _numbers(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, :width] = planes.T
    return full.view("<i8").ravel()


def _narrow(ids: np.ndarray) -> bytes:
    return _planes(ids, 5)


def _wide(data: bytes) -> np.ndarray:
    return _numbers(data, 5)


def _bytes(values: np.ndarray) -> bytes:
    return _planes(np.ravel(values), 4)


def _ints(data: bytes) -> np.ndarray:
    return _numbers(data, 4)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BLOCK_BYTES):
        hashes, at = hash_column(batch.column("text"), SPACED)
        tokens = np.insert((hashes >> np.uint64(24)).astype(np.int64) | 2, at[1:], END)
        sizes = np.diff(at) + 1
        words, stream = np.unique(tokens, return_inverse=True)
        train = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), sizes)
        row = [batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), sizes.tolist()]
        row += [_narrow(words), _bytes(np.bincount(stream, train, len(words))), _bytes(stream)]
        names = ["doc_ids", "held_out", "sizes", "words", "hits", "stream"]
        types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)


class _Bigrams:
    """The distinct bigrams of a block, ordered by shard and words."""

    def __init__(self, row: dict, shards: int, hot: np.ndarray):
        self.words, stream = _wide(row["words"]), _ints(row["stream"])
        sizes = np.array(row["sizes"])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        before = np.roll(stream, 1) + 1
        before[first] = 0
        ids = np.append(START, self.words)
        keys, self.which = np.unique(before * len(self.words) + stream, return_inverse=True)
        self.u, self.v = np.divmod(keys, len(self.words))
        left, right = ids[self.u], self.words[self.v]
        self.shard = np.where(np.isin(left, hot), left // 4 + right // 4, left // 4) % shards
        self.order = np.argsort(self.shard, kind="stable")
        train = np.repeat(~np.array(row["held_out"], bool), sizes)
        self.counts = np.bincount(self.which, train, len(keys)).astype(np.int64)
        self.left, self.right, self.stream = left, right, stream


def _ask_bigrams(shards: int, hot: np.ndarray):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _Bigrams(row, shards, hot)
                cuts = np.searchsorted(own.shard[own.order], np.arange(shards + 1))
                for shard in np.flatnonzero(np.diff(cuts)).tolist():
                    part = own.order[cuts[shard] : cuts[shard + 1]]
                    columns = [[shard], [row["block"]], [_narrow(own.left[part])], [_narrow(own.right[part])], [_bytes(own.counts[part])]]
                    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["shard", "block", "left", "right", "counts"])

    return ask


def _classes(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _count_bigrams(shards: int, hot: np.ndarray):
    def count(key, frame: pd.DataFrame) -> pd.DataFrame:
        shard, answers = int(key[0]), []
        lefts = [_wide(x) for x in frame["left"]]
        left, right = np.concatenate(lefts), np.concatenate([_wide(x) for x in frame["right"]])
        counts = np.concatenate([_ints(x) for x in frame["counts"]])
        order = np.lexsort((right, left))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        total = np.bincount(which, counts).astype(np.int64)
        words, context = np.unique(left[order][new], return_inverse=True)
        followers = [np.bincount(context, total == n, len(words)) for n in (1, 2)]
        followers.append(np.bincount(context, total > 2, len(words)))
        table = np.stack([np.bincount(context, total, len(words)), *followers], axis=1)
        at = 0
        for block, size in zip(frame["block"], map(len, lefts)):
            own = np.unique(left[at : at + size])
            answers.append(("bigrams", block, shard, _bytes(total[which[at : at + size]]), _bytes(table[np.searchsorted(words, own)].T)))
            at += size
        for part in np.flatnonzero(np.isin(words, hot)).tolist():
            answers.append(("hot", int(words[part]), shard, table[part].astype(np.int64).tobytes(), b""))
        follows, n = np.unique(right[order][new][total > 0], return_counts=True)
        for receiver in np.unique(follows // 4 % shards).tolist():
            own = follows // 4 % shards == receiver
            answers.append(("follows", receiver, shard, _narrow(follows[own]), _bytes(n[own])))
        answers.append(("classes", 0, shard, _classes(total).tobytes(), b""))
        return pd.DataFrame(answers, columns=["kind", "receiver", "shard", "first", "second"])

    return count


def _ask_words(shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = _wide(row["words"])
                home = words // 4 % shards
                rows = [{"kind": "asked", "receiver": x, "block": row["block"], "first": _narrow(words[home == x]), "second": b""} for x in np.unique(home).tolist()]
                types = {"kind": pa.string(), "receiver": pa.int64(), "block": pa.int64(), "first": pa.binary(), "second": pa.binary()}
                yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return ask


def _count_words(key, frame: pd.DataFrame) -> pd.DataFrame:
    told, asked = frame[frame["kind"] == "follows"], frame[frame["kind"] == "asked"]
    parts = [_wide(x) for x in told["first"]] or [np.empty(0, np.int64)]
    words, which = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(which, np.concatenate([_ints(x) for x in told["second"]] or [np.empty(0)]), len(words)).astype(np.int64)
    answers, padded = [("classes", 0, int(key[0]), np.append(_classes(total), [total.sum(), len(words)]).tobytes(), b"")], np.append(total, 0)
    for block, data in zip(asked["block"], asked["first"]):
        own = _wide(data)
        place = np.searchsorted(words, own)
        known = np.append(words, -1)[place] == own
        answers.append(("words", block, int(key[0]), _bytes(np.where(known, padded[place], 0)), b""))
    return pd.DataFrame(answers, columns=["kind", "receiver", "shard", "first", "second"])


def discounts(classes: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1 to 4."""
    n = np.maximum(classes[:4].astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    steps = np.array([k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)])
    return np.append(0.0, np.clip(steps, [0.05, 0.1, 0.15], [0.95, 1.9, 2.85]))


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a file that is gone once the array is, mapped into memory."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _score(shards: int, hot: dict[int, np.ndarray], pairs: np.ndarray, singles: np.ndarray, n_tokens: int, n_words: int):
    off, off_single = discounts(pairs), discounts(singles)
    hot_words = np.array(sorted(hot), np.int64)
    n_follow, n_followers = float(singles[4]), int(singles[5])
    spare = off_single[1:] @ [singles[0], singles[1], n_followers - singles[0] - singles[1]]

    def score(key, blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = blocks.iloc[0]
        own = _Bigrams(row, shards, hot_words)
        answers = answers.sort_values("shard")
        bigrams, words = answers[answers["kind"] == "bigrams"], answers[answers["kind"] == "words"]
        counts, context = np.zeros(len(own.u)), np.zeros((len(own.words) + 1, 4))
        counts[own.order] = np.concatenate([_ints(x) for x in bigrams["first"]])
        cuts = np.searchsorted(own.shard[own.order], np.arange(shards + 1))
        for shard, data in zip(bigrams["shard"], bigrams["second"]):
            here = np.unique(own.u[own.order[cuts[shard] : cuts[shard + 1]]])
            context[here] = _ints(data).reshape(4, -1).T
        ids = np.append(START, own.words)
        for word, stats in hot.items():
            context[ids == word] = stats
        follows = np.zeros(len(own.words))
        home = own.words // 4 % shards
        follows[np.argsort(home, kind="stable")] = np.concatenate([_ints(x) for x in words["first"]])

        single = (follows - off_single[np.minimum(follows, 3).astype(int)] + spare / (n_words + 1)) / n_follow if n_follow else np.ones(len(follows))
        total = context[own.u, 0]
        saved_up = context[own.u, 1:] @ off[1:]
        kept = counts - off[np.minimum(counts, 3).astype(int)]
        chance = np.where(total > 0, (kept + saved_up * single[own.v]) / np.maximum(total, 1), single[own.v])
        chance = _mapped(np.log10(chance))
        hits = context[1:, 0].copy()
        hits[own.words == END] = context[0, 0]
        base = _mapped(np.log10((hits + 0.5) / (n_tokens + 0.5 * (n_words + 1))))

        text = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
        add = lambda values: np.bincount(text, values, len(row["sizes"]))
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"),
            "held_out": row["held_out"],
            "n_tokens": row["sizes"],
            "n_known": add(hits[own.stream] > 0).astype(np.int64),
            "base_score": add(base[own.stream]),
            "score": add(chance[own.which]),
        })

    return score


def score_texts(documents: DataFrame) -> DataFrame:
    """Score (doc_id, text, held_out) with a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score (of single words with half a count added) and score, both as
    log10 of the text's probability.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    blocks = saved(documents.mapInArrow(_pack, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "blocks")
    train = F.aggregate(F.zip_with("sizes", "held_out", lambda n, out: F.when(out, 0).otherwise(n).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
    every = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    n_tokens, n_all = (x or 0 for x in blocks.select(F.sum(train), F.sum(every)).first())
    shards = 1 + n_all // SHARD_TOKENS

    frequent = blocks.select("words", "hits").mapInPandas(_frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    hot = np.array([START, *(x["word"] for x in frequent.where(F.col("n") > HOT * n_tokens).collect())], np.int64)

    asked = blocks.mapInArrow(_ask_bigrams(shards, hot), "shard int, block long, left binary, right binary, counts binary")
    counted = saved(asked.groupBy("shard").applyInPandas(_count_bigrams(shards, hot), _ANSWERS), "bigrams")
    follows = counted.where("kind = 'follows'").select("kind", "receiver", F.lit(0).cast("long").alias("block"), "first", "second")
    wanted = blocks.select("block", "words").mapInArrow(_ask_words(shards), "kind string, receiver long, block long, first binary, second binary")
    words = saved(follows.unionByName(wanted).groupBy("receiver").applyInPandas(_count_words, _ANSWERS), "words")

    numbers = lambda rows: sum((np.frombuffer(x["first"], np.int64) for x in rows), np.zeros(1, np.int64))
    pairs = numbers(counted.where("kind = 'classes'").select("first").collect())
    singles = numbers(words.where("kind = 'classes'").select("first").collect())
    parts = counted.where("kind = 'hot'").select("receiver", "first").collect()
    hot_stats = {w: numbers([x for x in parts if x["receiver"] == w]) for w in hot.tolist()}
    answers = counted.where("kind = 'bigrams'").union(words.where("kind = 'words'"))
    score = _score(shards, hot_stats, np.resize(pairs, 4), np.resize(singles, 6), n_tokens, int(np.resize(singles, 6)[5]))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(answers.groupBy("receiver")).applyInPandas(score, schema)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def _frequent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words that are frequent in a block; a word frequent in all texts is so in some."""
    for frame in frames:
        for words, hits in zip(frame["words"], frame["hits"]):
            ids, n = _wide(words), _ints(hits)
            often = n > HOT / 2 * n.sum()
            yield pd.DataFrame({"word": ids[often], "n": n[often]})
