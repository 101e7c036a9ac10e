"""Secrets through the trigram index against plain searches. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from lakegrid.llm.secret_scan import RULES, find_secrets, scan
from lakegrid.llm.trigrams import ANY, required_trigrams

WORD = "(?:" + "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w)
                        for w in ("password", "passwd", "secret", "token", "api_key", "apikey")) + ")"
PLAIN = (("assign", re.compile(WORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
         ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24))


def plain(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, rx, group, least) in enumerate(PLAIN)
             for m in rx.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


TEXTS = ["", None, 'PassWord = "hunter22"', "tokens: abcdef", "token=token=abcdefgh", "éé api_key:'x' apiKEY=ABCDEF1",
         "AKIA" + "A" * 15, "AKIA" + "A" * 16 + " AKIAAKIA" + "B" * 20, "toKen=abcdefg", "paſſword=abcdefg",
         "secret= " + "0123456789abcdef" * 3, "0123456789abcdef0123456", "f" * 100_000, "pass", "api", "token : 12345", "\U0001f600 secret:a1b2c3"]


def test_same_as_plain_searches(spark):
    rnd = random.Random(5)
    parts = ["token", "SECRET", "=", ": ", "'", "AKIA", "abc123", "DEADBEEF99", "0a" * 13, " ", "é", "passwd", "api", "_key"]
    texts = TEXTS + ["".join(rnd.choice(parts) for _ in range(rnd.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "token=abcdef", 1)],
                                 "doc_id long, text string, secrets int")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)} | {None: [("assign", 0, 12)]}
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("pattern", "query"), [
    ("abcd", {("abc", "bcd")}), ("AKIA[A-Z0-9]+", {("aki", "kia")}), ("[0-9a-f]{24,}", {()}), ("ab(c|de)f?", {("abc",), ("abd", "bde")}),
    ("(foo|barn)x+", {("foo",), ("bar", "arn")}), ("(foo)*x", {()}), ("(foo){2}", {("foo",)}), ("a.bcd", {("bcd",)})])
def test_trigram_queries(pattern, query):
    got = {tuple(sorted(x)) for x in required_trigrams(pattern)}
    assert all(any(set(g) <= set(w) for w in query) or g in query for g in got)
    assert (required_trigrams(pattern) == ANY) == (query == {()})


def test_rules_with_trigrams_skip_other_texts():
    assert [required_trigrams(r.pattern) == ANY for r in RULES] == [False, False, True]
    assert scan([b"nothing here"]) == [[]]
