"""URLs judged by allow and block rules in a trie.

A rule names a host, which stands for its subdomains too, and the start of a
path.  The trie goes down the labels of the host from the last to the first,
then along the segments of the path, so one walk meets every rule that fits a
URL, and the longest one decides, be it an allow or a block entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.decontamination import lower_ascii

# Rules in one broadcast trie; more rules are dealt into several tries, each walked for every URL.
TRIE_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by the labels of their hosts, last label first, then by the segments of their paths."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        self.longest = 0  # characters after the last slash of a rule
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"{verdict}: a rule allows or blocks")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *whole, rest = path.split("/")
            node = node.setdefault("/", {})  # no label holds a slash
            for segment in whole:
                node = node.setdefault(segment + "/", {})
            starts = node.setdefault("", {})  # of the next segment, each with its rule
            starts[rest] = max(starts.get(rest, (0, "", "")), (len(host + path), host + path, verdict))
            self.longest = max(self.longest, len(rest))

    def fitting(self, host: str, path: str) -> Iterator[tuple[int, str, str]]:
        """(length, rule, verdict) of every rule that fits."""
        node = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                return
            below = node.get("/")
            for i, segment in enumerate(segments):
                if below is None:
                    break
                if starts := below.get(""):
                    cuts = range(min(len(segment), self.longest) + 1)
                    yield from (starts[segment[:n]] for n in cuts if segment[:n] in starts)
                below = below.get(segment + "/") if i + 1 < len(segments) else None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Every input row as ``row`` with the ``host`` and ``path`` of its URL, the ``rule`` that decides and its ``verdict``.

    ``rules`` are (``allow`` or ``block``, host, start of the path).  Of the rules that fit, the one with the most
    characters decides; of two equal rules, the block entry.  Where none fits, ``rule`` is NULL and the verdict is
    ``otherwise``; that holds for URLs that are NULL, empty or without ``://`` too, whose host and path are empty.
    Repeated rows stay repeated, and an empty table gives an empty result.
    """
    rules = list(rules)
    context = pages.sparkSession.sparkContext
    parts = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"),
                         url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))

    def longest(some: list) -> Column:
        shared = context.broadcast(RuleTrie(some))  # TRIE_RULES rules at most

        @F.pandas_udf("length int, rule string, verdict string")
        def match(host: pd.Series, path: pd.Series) -> pd.DataFrame:
            trie = shared.value
            found = [max(trie.fitting(h, p), default=(None, None, None)) for h, p in zip(host, path, strict=True)]
            return pd.DataFrame(found, columns=["length", "rule", "verdict"]).astype({"length": "Int32"})

        return match("host", "path")

    found = parts.withColumn("found", F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))
    for at in range(0, len(rules), TRIE_RULES):
        found = found.withColumn("found", F.greatest("found", longest(rules[at:at + TRIE_RULES])))
    return found.select("row", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
