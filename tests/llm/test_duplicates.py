"""Exact and near duplicates against brute force. All texts are made up."""

import random

from salesyard.llm import digest_index as D
from salesyard.llm.components import components
from salesyard.llm.near_duplicates import near_duplicates

TEXTS = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT É"), (4, "same text é"), (5, None), (6, ""), (7, "other"), (7, "other"), (None, "other")]


def _digests(spark, rows):
    return D.with_digest(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "_digest")


def test_largest_id_of_equal_texts_stays(spark):
    digests = _digests(spark, TEXTS)
    index = D.insert(D.empty_index(digests), digests, 2)
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in D.resolve(digests, index).collect())
    assert got == [(0, 7, 3, False), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True), (7, 7, 3, True), (7, 7, 3, True)]


def test_index_grows_and_forgets(spark):
    first, second = _digests(spark, TEXTS[:4]), _digests(spark, [(9, "same text"), (10, "new")])
    index = D.insert(D.insert(D.empty_index(first), first, 3), second, 3)
    assert {(r["keep_id"], r["group_size"]) for r in D.entries(index).collect()} == {(9, 3), (3, 1), (4, 1), (10, 1)}
    left = D.entries(D.delete(index, second, 3)).collect()
    assert {r["keep_id"] for r in left} == {3, 4}
    nothing = _digests(spark, [])
    assert D.resolve(nothing, D.insert(D.empty_index(nothing), nothing, 1)).count() == 0


def test_overflowing_filter_is_rebuilt_from_stored_digests():
    shard, keys = D.Shard(), [random.Random(i).randbytes(32) for i in range(9000)]
    for i, key in enumerate(keys):
        shard.add(key, i, 1)
    assert len(shard.filter.table) > 1024 and all(key in shard.filter for key in keys)
    again = D.Shard(next(shard.row(0).itertuples()))
    for key in keys[:8000]:
        again.remove(key)
    assert list(again.stored) == keys[8000:] and all(key in again.filter for key in keys[8000:])


def _shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_equal_all_pairs_comparison(spark):
    chance, rows = random.Random(3), [(900, None), (901, ""), (902, "one two"), (903, "ONE two"), (None, "one two")]
    for family in range(12):
        base = [f"w{chance.randrange(500)}" for _ in range(chance.choice([4, 30, 200]))]
        for copy in range(12):
            words = [f"x{chance.randrange(500)}" if chance.random() < copy / 150 else w for w in base]
            rows.append((family * 20 + copy, " ".join(words)))
    sets = {i: _shingles(text, 3) for i, text in rows if i is not None}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows) and near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "node long, to long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}
