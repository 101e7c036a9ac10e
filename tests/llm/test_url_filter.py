"""URLs judged by a trie against a test of every rule."""

from __future__ import annotations

import random
import re

import pytest

from lakegrid.llm import url_filter
from lakegrid.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("block", "a.com", ""), ("allow", "a.com", "/x"), ("allow", "b.a.com", "/x/y"), ("block", "b.a.com", "/x/y")]


def expected(url, rules):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = judge_urls(pages, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((u, *expected(u, rules)) for u in urls), key=str)


def test_odd_urls(spark):
    check(spark, [None, "", "example.org/es/", "http://", "http://ORG", "http://org/", "https://WWW.Example.org/es", "https://www.example.org/es/x?y#z",
                  "http://example.org/en/12/3", "http://notexample.org/es/", "a://b://example.org/es/", "http://\u0130.org/", "http://example.org?/es/",
                  "http://example.org#/es/", "http://x.com/de/" + "long/" * 50_000, "http://org./", "http://user@a.com:80/x", "http://org/", "http://a.com//x"])


@pytest.mark.parametrize("trie_rules", [1_000_000, 2])
def test_random_urls(spark, monkeypatch, trie_rules):
    monkeypatch.setattr(url_filter, "TRIE_RULES", trie_rules)
    rnd = random.Random(4)
    host = lambda: ".".join(rnd.choices(["a", "b", "com", "org", "example"], k=rnd.randrange(1, 4)))
    path = lambda: "".join(rnd.choices(["/", "x", "/y", "1", "en"], k=rnd.randrange(6)))
    check(spark, [f"http://{host()}{path()}" for _ in range(2000)])
    check(spark, [f"http://{host()}/{path()}" for _ in range(500)], [(rnd.choice(["allow", "block"]), host(), path()) for _ in range(7)])


def test_no_rows_no_rules_and_wrong_verdicts(spark):
    check(spark, [])
    check(spark, ["http://a.com/"], [])
    with pytest.raises(ValueError, match="deny"):
        judge_urls(spark.createDataFrame([("u",)], "url string"), [("deny", "org", "/")])
