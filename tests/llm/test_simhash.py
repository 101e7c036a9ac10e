"""Fingerprints, close pairs and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from lakegrid.llm import simhash
from lakegrid.llm.components import connected_components
from lakegrid.llm.simhash import BLOCKS, close_links, drop_near_copies, fingerprint, linked, near_copies


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """The component of each fingerprint, by the position of its first member."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def noisy(rnd, centre, bits):
    for b in rnd.sample(range(64), bits):
        centre ^= 1 << b
    return centre


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.fixture
def prints():
    rnd = random.Random(3)
    centres = [rnd.getrandbits(64) for _ in range(500)]
    return list(dict.fromkeys(centres + [noisy(rnd, c, rnd.randrange(1, 7)) for c in centres[:200] for _ in range(3)]
                              + [noisy(rnd, centres[0], 2) for _ in range(300)]))


@pytest.mark.parametrize("text", ["", " \t", "One", "One  two\nTHREE", "É é a b c d É é", "a b c d e f g h " * 3000, "x y z\x1cw q r"])
def test_fingerprint(text):
    assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_links_inside_a_shard(prints, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    links = linked(np.array(prints, np.uint64), BLOCKS[0], 64, 4)
    assert all(a != b for a, b in links)
    labels = dict(zip(prints, components(prints), strict=True))
    assert all(labels[a] == labels[b] for a, b in links)


def test_links_join_all_close_pairs(spark, prints, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE_SHARE", 2)
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(close_links(rows)).collect()}
    got = [roots.get(signed(p), signed(p)) for p in prints]
    want = components(prints)
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_a_long_path_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_documents(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    texts = [" ".join(word() for _ in range(400)) for _ in range(20)]
    near = [t + " " + word() for t in texts[:8]]
    docs = [(i + 1, t, "x") for i, t in enumerate(texts + near)]
    docs += [(None, texts[0], None), (50, None, "x"), (51, "", "x"), (51, "", "x"), (None, "only one", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, fingerprint string")
    got = near_copies(df).collect()
    prints = [plain_fingerprint(t) for _, t, _ in docs]
    label = components(prints)
    first = {}
    for (doc_id, _, _), c in zip(docs, label, strict=True):
        if doc_id is not None:
            first[c] = min(first.get(c, doc_id), doc_id)
    want = [(d, signed(p), first.get(c)) for (d, _, _), p, c in zip(docs, prints, label, strict=True)]
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(want, key=str)
    left = drop_near_copies(df)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == set(first.values()) | {None}
    assert near_copies(df.limit(0)).count() == 0
