"""Secrets in whole texts, found through a trigram index.

Each block of documents gets an inverted index of its own: for every trigram
that some rule asks for, the postings are the documents that hold it.  A rule's
Boolean trigram query (see :mod:`lakegrid.llm.trigrams`) is answered by
intersecting and joining postings, and the rule's expression then runs over the
candidates alone.  A rule without mandatory trigrams runs over every text.

An index for the whole corpus would have to be joined back to the texts; as
every text is read only once here, blocks of the size of an Arrow batch need
neither a shuffle nor a second read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.trigrams import ANY, required_trigrams

# Texts are indexed together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and the shortest accepted text of one group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def postings(texts: list[bytes], wanted: list[str]) -> dict[str, set[int]]:
    """The texts in which each wanted trigram occurs, in either case."""
    slot = np.zeros(1 << 24, np.uint16)
    codes = [int.from_bytes(t.encode(), "big") for t in wanted]
    slot[codes] = np.arange(1, len(codes) + 1)
    joined = np.frombuffer(b"\n\n".join(texts).lower() + b"\n\n\n", np.uint8).astype(np.uint32)
    found = slot[joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]]
    at = np.flatnonzero(found)
    ends = np.cumsum([len(t) + 2 for t in texts])
    pairs = np.unique(np.searchsorted(ends, at, "right") * (len(codes) + 1) + found[at])
    index: dict[str, set[int]] = {t: set() for t in wanted}
    for text, number in zip(*(x.tolist() for x in np.divmod(pairs, len(codes) + 1)), strict=True):
        index[wanted[number - 1]].add(text)
    return index


def scan(texts: list[bytes], rules=RULES) -> list[list[tuple[int, int, int]]]:
    """(start, end, number of the rule) of every secret in each text, in code points, in order."""
    queries = [required_trigrams(r.pattern) for r in rules]
    index = postings(texts, sorted({t for q in queries for need in q for t in need}))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        expression = re.compile(rule.pattern)
        candidates = (range(len(texts)) if query == ANY
                      else set().union(*(set.intersection(*(index[t] for t in need)) for need in query)))
        for i in candidates:
            if i not in decoded:
                decoded[i] = texts[i].decode()
            found[i] += [(m.start(), m.end(), number) for m in expression.finditer(decoded[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
    return [sorted(x, key=lambda s: (s[0], s[2])) for x in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` (array of kind, start and end) of every row.

    Matches of one rule are leftmost and do not overlap; those of different
    rules may.  Positions count code points and ``end`` is exclusive.  A NULL text
    is an empty one.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))
    span = F.struct(F.lit("").alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))
    schema = texts.select("doc_id", F.array(span).alias("secrets")).schema
    kinds = [r.kind for r in rules]
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            sizes = np.cumsum(np.fromiter((len(t.as_buffer()) for t in batch.column("text")), np.int64, len(batch)))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    part = batch.slice(a, b - a)
                    spans = [[{"kind": kinds[k], "start": s, "end": e} for s, e, k in x]
                             for x in scan(part.column("text").to_pylist(), rules)]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, arrow)],
                                                     names=["doc_id", "secrets"])

    return texts.mapInArrow(run, schema)
