"""Fingerprint groups against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import xxhash

from salesyard.llm import queries
from salesyard.llm.components import components
from salesyard.llm.fingerprints import find_links, spanning_links


def _fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split(" ")
    words = [w for part in words for w in part.split() if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """The least key that links lead to, for a dictionary of fingerprints."""
    group = {i: i for i in prints}
    while True:
        before = dict(group)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
        if group == before:
            return group


def test_groups_equal_all_pairs_comparison(spark, scratch):
    chance, rows = random.Random(4), [(900, None), (901, ""), (902, " \t\n"), (903, "One  TWO"), (904, "one\ttwo"), (905, "École É"), (906, "école É"), (907, "long " * 200_000), (908, "x" * 700_000)]
    for family in range(8):
        base = [f"w{chance.randrange(300)}" for _ in range(chance.choice([2, 40, 400]))]
        for copy in range(10):
            rows.append((family * 10 + copy + 1, " ".join(f"x{chance.randrange(300)}" if chance.random() < copy / 400 else w for w in base)))
    prints = {i: _fingerprint(text) for i, text in rows}
    group = _groups(prints)
    assert len(set(group.values())) < len(rows) - 20
    spark.createDataFrame([*rows, rows[5], (None, "ONE two")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.similar_fingerprints(spark, scratch).collect()
    assert sorted((x["doc_id"] or -1, x["fingerprint"], x["component_id"]) for x in got) == sorted(
        (i, f"{prints[of]:016x}", group[of]) for i, of in [*zip(prints, prints), (rows[5][0], rows[5][0]), (-1, 903)]
    )


def test_links_connect_all_near_fingerprints(spark):
    """Few differing bits around few centres, so that neighbours lie in many tiles."""
    chance = random.Random(5)
    values = {c ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))) for c in (0, (1 << 64) - 1, chance.getrandbits(64)) for _ in range(150)}
    prints = {i: x for i, x in enumerate(sorted(values))}
    expected = _groups(prints)
    signed = {i: x - (1 << 64) if x >> 63 else x for i, x in prints.items()}
    links = components(find_links(spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long"), 3)).collect()
    root = {x["node"]: x["to"] for x in links}
    got = [root.get(x, x) for x in signed.values()]
    assert len(set(got)) == len(set(expected.values())) == len(set(zip(got, expected.values())))


def test_few_links_connect_the_same():
    left, right = np.array([3, 4, 4, 7, 0, 0]), np.array([4, 5, 3, 8, 0, 7])
    a, b = spanning_links(left, right, 9)
    assert sorted(zip(a.tolist(), b.tolist())) == [(4, 3), (5, 3), (7, 0), (8, 0)]


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert queries.similar_fingerprints(spark, scratch).count() == 0
