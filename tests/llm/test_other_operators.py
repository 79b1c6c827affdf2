"""Decontamination, mixing, archives, licences and personal data. All rows are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesyard.llm import decontamination, licenses, mixing, personal_data, warc
from salesyard.llm.shared import saved


def test_every_shared_window_is_found(spark):
    chance = random.Random(5)
    word = lambda n: f"w{chance.randrange(n)}"
    items = [(str(i), " ".join(word(40) for _ in range(n))) for i, n in enumerate([1, 5, 12, 13, 14, 60, 60, 200])] + [("none", None), ("empty", "!")]
    documents = [(0, None), (1, ""), (2, items[3][1].upper())]
    for i in range(3, 60):
        source = chance.choice(items[:8])[1].split()
        a = chance.randrange(len(source))
        documents.append((i, " ".join([word(90) for _ in range(chance.randrange(30))] + source[a : a + chance.randrange(30)] + [word(90)])))
    found = decontamination.judge(decontamination.find_passages(spark.createDataFrame(documents, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")))
    for row in found.collect():
        words, hit, names = (row["text"] or "").lower().split(), set(), set()
        for name, text in items[:8]:
            own = text.split()
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        assert (row["_words"], row["_hit"], row["_items"]) == (len(words), len(hit), sorted(names))
        assert row["_contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_budget_is_met_exactly_where_lengths_allow():
    lengths, counts = np.array([3, 7, 11, 400]), np.array([50, 9, 20, 300])
    for budget in (0, 1, 3, 25, 1234, 100_001, 10**9):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        missing = min(budget, int((lengths * counts).sum())) - int((taken * lengths).sum())
        assert missing == (budget if budget < 3 else 0)
    assert mixing.fit_budget(np.array([70_000]), np.array([2]), 100_000).tolist() == [1]
    assert mixing.fit_budget(np.array([30_000, 70_000]), np.array([1, 2]), 100_000).tolist() == [1, 1]
    assert mixing.fit_budget(np.array([600_001, 700_001]), np.array([2, 2]), 1_200_002).tolist() == [2, 0]
    assert sum(mixing.share_targets([100, 10, 5, 0])) == pytest.approx(172.5)


def test_budgets_of_few_long_documents_equal_a_search_of_all_choices():
    chance = random.Random(1)
    for number in range(120):
        longest = chance.choice([300, 180_000, 3_000_000])
        lengths = sorted(chance.sample(range(1, longest), 4))
        counts = [chance.randrange(1, 4) for _ in lengths]
        budget = chance.randrange(1, 3 * longest)
        sums = (sum(a * b for a, b in zip(lengths, x)) for x in itertools.product(*[range(n + 1) for n in counts]))
        best = max(x for x in sums if x <= budget)
        taken = mixing.fit_budget(np.array(lengths), np.array(counts), budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        found = int((taken * lengths).sum())
        assert found == best if budget <= mixing.EXACT_WORDS else 0.99 * best <= found <= best


def test_mix_is_repeatable_and_bounded(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, "w " * (i % 9)) for i in range(900)] + [(None, "a", None), (5, "a", "w")]
    sizes = saved(mixing.count_words(spark.createDataFrame(rows, "doc_id long, source string, text string")), "sizes")
    first, again = (sorted(map(repr, mixing.mix(sizes).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    by_source = mixing.mix(sizes).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r["taken"] - r["target"]) <= 1 and r["most"] <= 2 for r in by_source.collect())
    assert mixing.mix(sizes.where("doc_id < 0")).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 90
    pages = [(1, "http://a\r\nX: y", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "http://f", long + "!")]
    folder = f"{scratch}/archives"
    warc.write_archives(warc.with_originals(spark.createDataFrame(pages, "page_id long, url string, html string")), folder)
    records = {r["page_id"]: r for r in warc.resolve_revisits(warc.read_archives(spark, folder)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in records.items()} == {1: ("revisit", 2), **{i: ("response", None) for i in range(2, 7)}}
    assert all(records[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in pages)
    assert all(records[i]["payload"].decode() == (html or "") for i, _, html in pages if i != 1)


def test_licences_in_lines_and_paragraphs(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 99)
    rows = [(1, "Some text.\nLICENSED under CC BY-NC 4.0\nmore"), (2, f"intro\n\n{mit[:150]}\n{mit[151:]}\n\nend"), (3, "licensed software under no terms"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "CC-BY-NC-4.0"), (2, "MIT")}
    assert all(r["dice"] >= 0.8 for r in found)


def test_close_notices_keep_their_own_licence(spark):
    notice = "This {} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    cases = {"GPL-3.0-or-later": ("program", "", "3"), "GPL-2.0-or-later": ("program", "", "2"), "AGPL-3.0-or-later": ("file", "Affero ", "3"), "LGPL-3.0-or-later": ("program", "Lesser ", "3"), "LGPL-2.1-or-later": ("library", "Lesser ", "2.1")}
    rows = [(name, notice.format(*words)) for name, words in cases.items()]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((x, x) for x in cases)


def test_contexts_teach_unseen_numbers(spark):
    known = [(i, f"please call +1 415 555 01{i:02} today") for i in range(20)]
    rows = [*known, (50, "please call 415 555 0199 today"), (51, "order 4155550198 shipped"), (52, None), (53, ".@a.b x@y.z@q.r 1.2.3.4.5 999.1.1.1")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in found[50]["added"]] == [("phone", 12, 24)] and not found[51]["added"] and not found[52]["spans"]
    assert [tuple(x) for x in found[53]["spans"]] == [("email", 0, 5), ("email", 6, 11), ("ip", 16, 23)]


def test_one_side_of_a_value_is_context_enough(spark):
    # Numbers and addresses are made up; the word after each known value differs.
    rows = [(i, f"Phone: +1 415 555 01{i:02} w{'abcdefghij'[i]}") for i in range(10)]
    rows += [(20 + i, f"{'abcdefghij'[i]}x user{i}@example.com wrote") for i in range(10)]
    rows += [(40 + i, f"host 10.0.0.{i} {'abcdefghij'[i]}y") for i in range(10)]
    rows += [(90, "Phone: 415 555 0199 rarely"), (91, "then root@localhost wrote"), (92, "host 2001:db8::1 answers"), (93, "at 415 555 0197 or root@elsewhere or 2001:db8::2")]
    found = {r["doc_id"]: [tuple(x) for x in r["added"]] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: x for i, x in found.items() if x} == {90: [("phone", 7, 19)], 91: [("email", 5, 19)], 92: [("ip", 5, 16)]}


def test_stages_keep_columns_whatever_their_names(spark, tiny):
    rows = [(i, f"the number {i} and words of text {i * i} for the mix", "en", "s", i, "x", 1) for i in range(40)] + [(99, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _words int, copies string, `a.b` int")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = saved(stage(spark, docs, tiny), "stage")
        assert kept.columns[:7] == docs.columns and 0 < kept.count() <= docs.count()
        assert number == 4 or len(kept.columns) == 7
        assert {r["_words"] for r in kept.collect()} <= {*range(40), None}
        assert stage(spark, docs.where("doc_id < 0"), tiny).count() == 0
        docs = kept
