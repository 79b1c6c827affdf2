"""Language identification, toxicity and text probabilities. All texts are made up."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from salesyard.llm import language_id as L
from salesyard.llm import ngram_model, toxicity
from salesyard.llm.words import ALPHANUMERIC, SPACED, hash_column, hash_words


def test_hashes_find_the_same_words_as_a_pattern():
    texts = ["A b\tB\x0bc", "", None, "é É e", "x" * 600_000 + " b " + "x" * 600_000, " b"]
    hashes, at = hash_column(pa.array(texts), SPACED)
    assert np.diff(at).tolist() == [4, 0, 0, 3, 3, 1]
    assert hashes[1] == hashes[2] == hashes[8] and hashes[7] == hashes[9] and hashes[4] != hashes[5]
    assert len(hash_words(b"it's 5_a", ALPHANUMERIC)[0]) == 4


def test_forward_pass_sums_all_segmentations():
    names = [b" ", b"a", b"b", b"ab", b" a", b"ba"]
    chances = np.random.default_rng(0).random((len(names), 2))
    words = [b" ab", b" aba", b" b"]
    rows = np.array([list(x.ljust(4)) for x in words], np.uint8)
    got = L.forward(rows, np.array([len(x) for x in words]), L.Pieces(names), np.vstack([np.zeros((1, 2)), chances]))
    for word, logs in zip(words, got):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            if all(x in names for x in parts):
                total += np.prod([chances[names.index(x)] for x in parts], axis=0)
        assert logs == pytest.approx(np.log(total))


def _log_chance(word, names, chances):
    """Sum over all segmentations of one word, in exact fractions."""
    sums = [[Fraction(1)] * chances.shape[1]]
    for end in range(1, len(word) + 1):
        own = [(start, names.index(word[start:end])) for start in range(end) if word[start:end] in names]
        sums.append([sum(sums[start][i] * Fraction(float(chances[n, i])) for start, n in own) for i in range(chances.shape[1])])
    return [math.log(x.numerator) - math.log(x.denominator) for x in sums[-1]]


def test_words_and_pieces_of_any_length_keep_all_segmentations():
    singles = [b" ", *(x.encode() for x in "abcdef"), *(bytes([x]) for x in "не".encode())]
    names = [*dict.fromkeys([*singles, b"ab", b"ba", b" abcabcabcabc", b"cabcabcabcabcabcab", "нене".encode(), "енененене".encode()])]
    chances = np.random.default_rng(1).random((len(names), 2)) * [1e-3, 1e-6]
    model = L.LanguageModel(["x", "y"], names, chances)
    words = ["abc" * 15, "не" * 12, "abcabcabcabcdef" * 20, "ab" * 700 + "f", "f" * 90, "a"]
    for word in words:
        data, starts, ends = L.split_words(word.encode(), model.pieces)
        logs = model._log_chances(data, starts, ends - starts).sum(axis=0)
        assert logs == pytest.approx(_log_chance(b" " + word.encode(), names, chances), rel=1e-9), word[:20]
    assert len(L.split_words(("f" * 90).encode(), model.pieces)[1]) == 91


def test_vocabulary_keeps_long_pieces():
    pieces = L.read_pieces(L.vocabulary_path())
    assert max(map(len, pieces)) > 30 and len(pieces) > 40_000


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en")] * 9 + [("der Hund und die Katze", "de")] * 9 + [("the", None), (None, "en"), ("", "en")]
    documents = spark.createDataFrame(rows, "text string, lang string")
    model = L.train(documents)
    asked = [("the dog",), ("die katze " * 3000,), (None,), ("",), ("12 34 !",), ("÷",)]
    got = L.identify(spark.createDataFrame(asked, "text string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und", "und"] and all(0 <= r["lang_score"] <= 1 for r in got)
    nothing = L.train(documents.where("lang = 'xx'"))
    assert L.identify(spark.createDataFrame(asked, "text string"), nothing).first()["lang_pred"] == "und"


def test_toxicity_learns_insults_of_any_language(spark):
    def labelled(rows):
        texts = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, text string")
        return texts, spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)] + [(0, None)], "doc_id long, toxic int")

    rows = [(f"plain words number {i} here", 0) for i in range(60)] + [(f"you grumbolo {i} here", 1) for i in range(30)]
    model = toxicity.train(*labelled([*rows, (None, 0), ("", 0)]))
    asked = [(1, "such a grumbolo here"), (2, "plain words"), (3, None), (4, ""), (5, "plain " * 20_000 + "grumbolo")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.7 and scores[5] > scores[2] and max(scores[2], scores[3], scores[4]) < 0.5
    untrained = toxicity.train(*labelled([]))
    assert toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), untrained).first()["score"] < 1e-6


def test_toxicity_tells_words_of_one_beginning_and_their_number_apart(spark):
    # Made-up words: toxic texts differ from plain ones only by the end of a long word, by how
    # often a word occurs, by a short word, or by characters inside a run without spaces.
    cases = [
        ("a grumbolonta here", "a grumbolonfe here"),
        ("fendiro and fendiro", "fendiro and more"),
        ("you zog", "you are"),
        ("今日天气很坏蛋啊", "今日天气很晴朗啊"),
    ]
    for toxic, plain in cases:
        rows = [(i, f"{'ab' * (i % 7)} {toxic if i % 3 == 0 else plain}", int(i % 3 == 0)) for i in range(90)]
        data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        high, low = toxicity.train(data.drop("toxic"), data.drop("text")).score(pa.array([toxic, plain]))
        assert high > 0.7 and low < 0.5, toxic


def test_label_model_learns_from_unlabelled_texts(spark, monkeypatch):
    # Made-up texts: toxic ones hold four of forty words, most of which few labels cover.
    chance = random.Random(2)
    letters = "bcdfghjklmnpqrstvwxz"
    word = lambda: "".join(chance.choice(letters) for _ in range(6))
    bad, plain = [word() for _ in range(40)], [word() for _ in range(300)]

    def text(toxic):
        return " ".join([*chance.sample(plain, 12), *chance.sample(bad, 4 if toxic else 0)])

    truth = [i % 3 == 0 for i in range(900)]
    documents = spark.createDataFrame([(i, text(x)) for i, x in enumerate(truth)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(120)], "doc_id long, toxic int")
    asked = pa.array([text(i < 200) for i in range(400)])

    def right():
        scores = toxicity.train(documents, labels).score(asked)
        return int(((scores >= 0.7) == (np.arange(400) < 200)).sum())

    with_model = right()
    monkeypatch.setattr(toxicity, "label_model", lambda votes, labels: np.where(labels < 0, 0.5, labels).astype(float))
    without = right()
    assert with_model > without + 10, (with_model, without)


def test_probabilities_equal_direct_kneser_ney(spark):
    texts = ["a b a b c", "A b", "b c a", "", None, "a a b d", "c d e f g a b"]
    asked = ["a b", "d", "unseen a", "", None]
    rows = [(i, x, i >= len(texts)) for i, x in enumerate(texts + asked)]
    tokens = [[*(x or "").lower().split(), "<end>"] for x in texts + asked]
    pairs = Counter(p for own in tokens[: len(texts)] for p in zip(["<start>", *own], own))
    follows = Counter(v for _, v in pairs)
    classes = lambda counts: np.array([sum(n == k for n in counts.values()) for k in range(1, 5)])
    off, off_single = ngram_model.discounts(classes(pairs)), ngram_model.discounts(classes(follows))
    spare = sum(off_single[min(n, 3)] for n in follows.values()) / (len(follows) + 1)
    single = lambda v: (follows[v] - off_single[min(follows[v], 3)] + spare) / len(pairs)

    def chance(u, v):
        own = [n for (left, _), n in pairs.items() if left == u]
        return (pairs[u, v] - off[min(pairs[u, v], 3)] + sum(off[min(n, 3)] for n in own) * single(v)) / sum(own) if own else single(v)

    assert sum(chance("a", v) for v in [*follows, "unseen"]) == pytest.approx(1)
    data = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for row in ngram_model.score_texts(data).collect():
        own = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(chance(u, v)) for u, v in zip(["<start>", *own], own)))
        assert row["n_tokens"] == len(own) and row["n_known"] == sum(v in follows for v in own)
    assert ngram_model.score_texts(data.where("doc_id < 0")).count() == 0
    assert ngram_model.score_texts(data.where("held_out")).first()["score"] == 0


def test_text_scores_of_odd_tables(spark):
    def scores(rows):
        found = ngram_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
        return {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in found}

    assert scores([]) == {}
    assert scores([(1, "x y", True), (2, None, True)]) == {1: (3, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    found = scores([(1, None, False), (2, "", True), (None, "a b a", False)])
    assert found[1] == found[2] and found[1][:3] == (1, 1, 5) and found[None][:3] == (4, 4, 5)
