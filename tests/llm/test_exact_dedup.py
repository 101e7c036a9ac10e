"""Groups of equal texts against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from lakegrid.llm.exact_dedup import drop_copies, equal_runs, group_copies

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {(d, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for d in ids}


def check(spark, rows):
    got = group_copies(spark.createDataFrame(rows, SCHEMA)).select(
        "row.doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    assert len(got) == len(rows)
    assert {tuple(r)[:4] for r in got} == expected(rows)
    kept = [r.text_sha256 for r in got if r.kept]
    assert sorted(kept) == sorted({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_white_space_nulls_and_repeated_rows(spark):
    rows = [(5, "a  b", "x"), (3, "a\t\nb", None), (9, "a b ", "x"), (1, None, "x"), (2, "", "x"), (4, "a b", "x"),
            (None, "a b", "x"), (None, "alone", None), (7, "twice", "x"), (7, "twice", "x"), (8, "é" * 200_000, "x"),
            (6, "é" * 200_000 + " ", "x"), (10, "A b", "x")]
    check(spark, rows)


def test_a_text_with_most_rows_spreads_over_many_ranges(spark):
    rows = [(i, "common  text" if i % 3 else f"text {i % 60}", None) for i in range(3000, 0, -1)] + [(None, "common text", None)]
    check(spark, rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    runs = equal_runs(docs, "doc_id", "text", ["doc_id"]).groupBy("part").count().collect()
    assert len(runs) > 20 and max(r["count"] for r in runs) < 300
    assert sorted((r.doc_id or 0, r.text) for r in drop_copies(docs).collect()) == sorted(
        [(1, "common  text")] + [(i, f"text {i % 60}") for i in range(3, 61, 3)])


def test_repeated_rows_of_a_divided_text_leave_one(spark):
    check(spark, [(i % 5, "same", None) for i in range(500)])
    check(spark, [(None, "same", None)] * 50)


def test_drop_copies_keeps_the_columns(spark):
    docs = spark.createDataFrame([(2, "t", "a"), (1, "t", "b"), (3, None, "c")], SCHEMA)
    left = drop_copies(docs)
    assert left.schema == docs.schema
    assert sorted(map(tuple, left.collect())) == [(1, "t", "b"), (3, None, "c")]
    assert drop_copies(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark):
    plan = equal_runs(spark.range(5).selectExpr("id doc_id", "string(id) text"), "doc_id", "text", ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(part") == plan.count("Exchange") == 1
