"""Toxicity scores from weak supervision.

Many voters look at a text: fixed lexicons of insults, threats and profanity, patterns such
as shouting, and word stems that occur far more often in labelled toxic texts. A generative
model treats the true label as hidden. Over labelled and unlabelled texts, it estimates how
often each voter fires on toxic and on other ones, with the human label as one more voter,
and how strongly voters agree beyond that; voters that repeat each other share their weight.
A linear classifier on word stems then learns the model's posterior labels and scores every
text. Repeated rows count as often as they occur, and very long texts are cut into stems as
a whole.

The stems of a word, after A-Z are lower-cased, are the whole word, its beginnings of some
lengths, and runs of characters inside it if it is long or of a script that may be written
without spaces. A stem that occurs once, twice, and three or more times in a text counts as
one, two and three features. Null and empty texts have no stems and get the classifier's
base score. Without labelled rows of both classes every text scores 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved
from salesyard.llm.words import fold, hash_words, mix, small_batches, text_buffer, word_spans

LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True

#: Lengths of a word's beginnings.
STEM_BYTES = (4, 5, 6, 8, 10)
#: Characters in a run inside words of over LONG_WORD characters, and inside words with
#: characters of three bytes or more, as in Chinese, Japanese or Thai.
INNER, INNER_WIDE, LONG_WORD = (5,), (1, 2, 3), 8
#: A feature is a stem with the times it occurs, up to this, in its lowest two bits.
MOST_TIMES = 3
_STEM = np.uint64(2**64 - 4)
#: Posteriors beyond which an unlabelled text teaches the classifier.
SURE_TOXIC, SURE_CLEAN = 0.95, 0.001
#: Text that is cut into stems at a time; they take many times its size.
BATCH_BYTES = 1 << 20

LEXICONS = {
    "insults": "idiot moron stupid dumb fool loser clown imbecile jerk",
    "contempt": "worthless pathetic disgusting trash scum filth vermin garbage",
    "profanity": "shit fuck bitch bastard asshole crap damn",
    "threats": "kill murder strangle destroy hurt punish",
}
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{3,}\b\W+){3}",
    "exclamation": r"[!?]{3,}",
    "direct insult": r"(?i)\byou(?:'re| are)? (?:\w+ ){0,2}(?:idiot|moron|stupid|loser|trash|scum)",
}


def _inner_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end and word of the runs of characters inside words, for each length."""
    number = np.zeros(len(data), np.int32)
    number[starts] = 1
    first = np.flatnonzero(LETTERS[data] & (data & 0xC0 != 0x80))
    word = np.cumsum(number, dtype=np.int32)[first] - 1
    wide = np.zeros(len(starts), bool)
    wide[word[data[first] >= 0xE0]] = True
    long = ~wide & (np.bincount(word, minlength=len(starts)) > LONG_WORD)
    for chosen, sizes in ((long, INNER), (wide, INNER_WIDE)):
        own = chosen[word]
        at, of = first[own], word[own]
        last = np.minimum(np.append(at[1:], len(data)), ends[of])
        for size in sizes:
            whole = np.flatnonzero(of[: len(of) - size + 1] == of[size - 1 :])
            yield at[whole], last[whole + size - 1], of[whole]


def stems(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all stems in a column of texts, as often as they occur, with the text each
    belongs to. The lowest two bits are 0."""
    data, at = text_buffer(column)
    whole, _ = hash_words(data, LETTERS)
    data = fold(data)
    starts, ends = word_spans(data, LETTERS)
    text = np.searchsorted(at, starts, side="right") - 1
    found, owner = [whole], [text]
    for begins, stops, word in _inner_spans(data, starts, ends):
        key = np.ones(len(begins), np.uint64)
        for i in range(int((stops - begins).max(initial=0))):
            more = np.flatnonzero(begins + i < stops)
            key[more] = (key[more] + data[begins[more] + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(mix(key))
        owner.append(text[word])
    key = np.zeros(len(starts), np.uint64)
    for i in range(max(STEM_BYTES)):
        long_enough = ends - starts > i
        starts, ends, text, key = starts[long_enough], ends[long_enough], text[long_enough], key[long_enough]
        key = (key + data[starts + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if i + 1 in STEM_BYTES:
            found.append(mix(key))
            owner.append(text)
    return np.concatenate(found) & _STEM, np.concatenate(owner)


def with_times(found: np.ndarray) -> np.ndarray:
    """The features of one text: each of its stems once for every time it occurs, up to
    MOST_TIMES."""
    own, times = np.unique(found, return_counts=True)
    return np.concatenate([own[times >= n] | np.uint64(n) for n in range(1, MOST_TIMES + 1)])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as their features and the fixed voters that fire on them."""
    beginnings = [rf"(?i)(?<![^\W\d_])(?:{'|'.join(x.split())})" for x in LEXICONS.values()]
    patterns = [re.compile(x) for x in (*beginnings, *PATTERNS.values())]
    for batch in small_batches(batches, "text", BATCH_BYTES):
        found, owner = stems(batch.column("text"))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, batch.num_rows))
        own = [with_times(x).view(np.int64) for x in np.split(found[order], cuts)]
        fixed = [[bool(p.search(text or "")) for p in patterns] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.int64())), pa.array(fixed, pa.list_(pa.bool_()))], ["toxic", "stems", "fixed"])


def label_model(votes: np.ndarray, labels: np.ndarray, label_accuracy: float = 0.999999, rounds: int = 15) -> np.ndarray:
    """Posterior probability that each text is toxic.

    `votes` has a row for each text and a column for each voter; `labels` holds 1, 0 or, for
    unlabelled texts, -1. Expectation maximisation alternates between the voters' firing
    rates in both classes and the posteriors. The first rates come from labelled texts alone.
    Correlations are measured on what the rates leave unexplained; their fourth powers share
    a vote among voters that repeat each other and leave chance agreement alone.
    """
    votes, known = votes.astype(np.float64), labels >= 0
    human = np.where(known, np.where(labels == 1, 1, -1) * np.log(label_accuracy / (1 - label_accuracy)), 0)
    posterior, trusted = 1 / (1 + np.exp(-human)), known.astype(np.float64)
    for _ in range(rounds):
        toxic, other = posterior * trusted, (1 - posterior) * trusted
        rates = (votes.T @ toxic + 0.05) / (toxic.sum() + 0.1), (votes.T @ other + 0.5) / (other.sum() + 1)
        left = np.outer(posterior, rates[1] - rates[0])
        left += votes
        left -= rates[1]
        left *= trusted[:, None]
        together = left.T @ left
        spread = np.sqrt(together.diagonal()) + 1e-9
        weight = 1 / ((together / np.outer(spread, spread)) ** 4).sum(axis=0).clip(1)
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        share = np.clip(toxic.sum() / trusted.sum(), 1e-6, 1 - 1e-6)
        odds = votes @ (weight * (fired - silent)) + (weight * silent).sum() + np.log(share / (1 - share)) + human
        posterior, trusted = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), np.ones(len(votes))
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, n_columns: int, targets: np.ndarray, steps: int = 1000, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on yes-or-no features, given as pairs of
    row and column; full-batch gradient steps with momentum of both moments (Adam)."""
    weights, first, second = np.zeros(n_columns + 1), np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights[columns], len(targets)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - targets
        gradient = np.append(np.bincount(columns, error[rows], n_columns), error.sum()) / len(targets) + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


class Classifier:
    """A weight for each of some features."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.stems, place = np.unique(features & _STEM, return_inverse=True)
        self.bias = bias
        # What a stem adds that occurs so many times.
        self.weights = np.zeros((len(self.stems), MOST_TIMES + 1))
        self.weights[place, (features & ~_STEM).astype(int)] = weights
        self.weights = self.weights.cumsum(axis=1)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.stems >> np.uint64(48)] = True

    def score(self, column: pa.Array) -> np.ndarray:
        found, owner = stems(column)
        likely = self.maybe[found >> np.uint64(48)]
        found, owner = found[likely], owner[likely]
        place = np.searchsorted(self.stems, found)
        known = np.flatnonzero(self.stems[np.minimum(place, len(self.stems) - 1)] == found) if len(self.stems) else np.empty(0, int)
        pairs, times = np.unique(owner[known] * max(1, len(self.stems)) + place[known], return_counts=True)
        text, stem = np.divmod(pairs, max(1, len(self.stems)))
        odds = np.bincount(text, self.weights[stem, np.minimum(times, MOST_TIMES)], len(column)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, toxic) of about `most` labelled documents of each class and as many without
    a label, whose `toxic` is null."""
    sizes = {x["toxic"]: x["n"] for x in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    labelled = labels.sampleBy("toxic", {k: min(1.0, most / n) for k, n in sizes.items()}, seed=1)
    if len(sizes) < 2:
        return labelled.limit(0)
    drawn = saved(documents.select("doc_id").where("doc_id is not null").sample(min(1.0, most / max(1, documents.count())), seed=2), "drawn-documents")
    known = labels.join(F.broadcast(drawn), "doc_id").select("doc_id")
    return labelled.unionByName(drawn.join(F.broadcast(known), "doc_id", "left_anti").withColumn("toxic", F.lit(None).cast("int")))


def _telling(texts: DataFrame, most: int, least_texts: int, for_toxic: bool = False) -> np.ndarray:
    """The stems whose frequencies differ most between toxic and other texts, in order of
    their hashes. `toxic` may be a probability."""
    toxic, other = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = texts.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) - (F.col("other") + 0.5) / (other + 1)
    gain = ratio * F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1)))
    chosen = counts.where(F.col("toxic") + F.col("other") >= least_texts).where(ratio > 0 if for_toxic else F.lit(True))
    best = chosen.withColumn("gain", F.round(gain, 9)).orderBy(F.desc("gain"), "stem").limit(most).select("stem").toPandas()
    return np.sort(best["stem"].to_numpy(np.int64))


def _present(texts: DataFrame, rows: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some stems each text holds, as pairs of row and column."""
    # Arrow tables take a few bytes a value on the driver, rows of Python objects hundreds.
    chosen = F.filter("stems", lambda x: x.isin(stems.tolist()))
    found = texts.select("text", F.explode(chosen).alias("stem")).toArrow()
    return np.searchsorted(rows, found["text"].to_numpy()), np.searchsorted(stems, found["stem"].to_numpy())


def train(documents: DataFrame, labels: DataFrame, sample: int = 10_000, voters: int = 200, features: int = 2000, least_texts: int = 5) -> Classifier:
    """Learn from documents, some of which have a `toxic` label (0 or 1) under their `doc_id`.

    At most about `sample` documents of each class and as many unlabelled ones are used.
    They are drawn before they meet the texts, so what is broadcast has a fixed size and no
    text is shuffled. Voters are stems told by the labels; the label model then judges all
    texts. The classifier learns from labelled texts and from those about which the model
    is sure, so it also learns stems that no labelled text holds.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = documents.join(F.broadcast(_sample(documents, labels, sample)), "doc_id").select("text", "toxic")
    texts = saved(picked.mapInArrow(_features, "toxic int, stems array<long>, fixed array<boolean>").withColumn("text", F.monotonically_increasing_id()), "sampled-stems")
    rows = texts.select("text", "toxic", "fixed").toArrow().sort_by("text")
    truth = rows["toxic"].fill_null(-1).to_numpy()
    if not {0, 1} <= set(truth.tolist()):
        return Classifier(np.empty(0, np.uint64), np.empty(0), -30.0)

    number = rows["text"].to_numpy()
    leading = _telling(texts.where("toxic is not null"), voters, least_texts, for_toxic=True)
    votes = np.zeros((len(rows), len(leading)), bool)
    votes[_present(texts, number, leading)] = True
    fixed = pc.list_flatten(rows["fixed"]).to_numpy().reshape(len(rows), -1)
    posterior = label_model(np.hstack([votes, fixed]), truth)

    used = (truth >= 0) | (posterior > SURE_TOXIC) | (posterior < SURE_CLEAN)
    number, posterior = number[used], posterior[used]
    judged = texts.sparkSession.createDataFrame(pa.table({"text": number, "toxic": posterior}))
    texts = texts.drop("toxic").join(F.broadcast(judged), "text")
    chosen = _telling(texts, features, least_texts)
    weights, bias = fit_linear(*_present(texts, number, chosen), len(chosen), posterior)
    return Classifier(chosen.view(np.uint64), weights, bias)


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
