"""Benchmark windows in documents against a plain search over all positions."""

from __future__ import annotations

import random
import re

from lakegrid.llm import decontamination
from lakegrid.llm.decontamination import drop_contaminated, find_contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=str)


def run(spark, docs, items):
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id int, text string"))
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got.collect()), key=str)


def test_random_texts_over_few_words(spark):
    rnd = random.Random(7)
    text = lambda n: " ".join(rnd.choice(["A", "b", "Éa", "c1"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 7, 9, 10, 11, 14, 30])] + [(12, text(12)), (2, text(15))]
    docs = [(i, text(rnd.randrange(0, 400))) for i in range(40)]
    docs += [(100 + i, text(20) + ", " + t.upper().replace(" ", "--") + "\n" + text(9)) for i, t in items]
    assert run(spark, docs, items) == brute_force(docs, items)


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, None), (2, ""), (3, "?!"), (None, item), (None, "clean"), (4, item), (4, item), (4, "other"),
            (5, "nine ten eleven"), (6, item * 3000), (7, "ONE two\x00three-four five six seven eight nine TEN")]
    items = [(1, item), (1, item), (None, item), (3, None), (4, "...")]
    assert run(spark, docs, items) == brute_force(docs, items)
    assert run(spark, docs, []) == brute_force(docs, [])
    assert run(spark, [], items) == []


def test_passages_are_found_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", -1)
    rnd = random.Random(9)
    text = lambda n: " ".join(str(rnd.randrange(3)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 11, 40, 60])]
    docs = [(i, text(300)) for i in range(30)] + [(50 + i, f"{items[3][1][2 * i:2 * i + 19]}") for i in range(40)]
    assert run(spark, docs, items) == brute_force(docs, items)


def test_few_positions_leave_a_row(spark):
    rnd = random.Random(3)
    texts = spark.createDataFrame([(1, " ".join(str(rnd.random()) for _ in range(5000)).replace("0.", "w"))], "doc_id long, text string")
    rows = decontamination._fingerprints(texts.select("doc_id", decontamination._padded_words(texts["text"]).alias("padded")), ["doc_id"]).count()
    assert 5000 / 5 < rows < 5000 / 3


def test_drop_contaminated_keeps_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "clean", 1), (2, "see " + passage, 2), (2, "clean too", 3), (None, passage, 4),
                                  (None, None, 5), (1, "clean", 1)], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.n_hit for r in left.collect()) == [1, 1, 3, 5]
