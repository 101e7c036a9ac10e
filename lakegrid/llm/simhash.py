"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it; fingerprints within ``MAX_BITS`` bits link their documents, and
linked documents form components.

Over all 64 bits, distances between unrelated texts crowd around 32, so a ball
of 4 bits would overlap both sides of nearly every split.  The bits are
therefore divided into three blocks with one vantage-point tree each: two
fingerprints within 4 bits differ by at most 1 bit in some block, and that
block's tree finds them.  A node of a tree parts fingerprints by their distance
to a vantage point.  By the triangle inequality a partner across the boundary
is possible only within the search radius of it, and only those fingerprints
go to both sides.  Leaves are the shards in which pairs are compared exactly.

The upper part of the trees is fitted to a bounded sample; any sample gives
the same pairs.  Shards that are still large are split further in their task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.components import connected_components
from lakegrid.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = tuple(np.uint64(m) for m in ((1 << 21) - 1, ((1 << 21) - 1) << 21, ((1 << 22) - 1) << 42))
# Sampled fingerprints that fit the trees: at most so many, and one in SAMPLE_SHARE.
SAMPLE_ROWS = 65536
SAMPLE_SHARE = 16
SAMPLES_PER_LEAF = 16
# A shard up to this size is compared pair by pair; a larger one is split first.
SHARD_ROWS = 4096
COMPARED_ROWS = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        spans = zip(starts[at:min(n, at + 65536)].tolist(), ends[at:at + 65536].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row; a NULL text reads as an empty one."""
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"])

    schema = texts.select("doc_id", "text_hash", F.lit(0).cast("long").alias("fingerprint")).schema
    return texts.mapInArrow(run, schema)


def _split(prints, vantage, block, radius, bound):
    """Which fingerprints lie outside the bound, and which inside it may have a partner there."""
    distance = np.bitwise_count((prints ^ vantage) & block).astype(np.int16)
    return distance > bound, (distance <= bound) & (distance > bound - radius)


def fit_tree(sample: np.ndarray, block: np.uint64, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and median distances of the inner nodes; the children of node i are 2i+1 and 2i+2."""
    vantages, bounds = np.zeros((1 << depth) - 1, np.uint64), np.zeros((1 << depth) - 1, np.int16)
    node, rnd = np.zeros(len(sample), np.int64), np.random.default_rng(SEED)
    for i in range(len(vantages)):
        own = sample[node == i]
        if len(own):
            vantages[i] = own[rnd.integers(len(own))]
            distance = np.bitwise_count((own ^ vantages[i]) & block)
            bounds[i] = np.median(distance)
            node[node == i] = 2 * i + 1 + (distance > bounds[i])
    return vantages, bounds


def leaves(prints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], block: np.uint64, radius: int):
    """(leaf, fingerprint) for every leaf that each fingerprint's ball reaches."""
    vantages, bounds = tree
    node = np.zeros(len(prints), np.int64)
    for _ in range(len(vantages).bit_length()):
        outside, near = _split(prints, vantages[node], block, radius, bounds[node])
        node, prints = (np.concatenate((2 * node + 1 + outside, 2 * node[near] + 2)),
                        np.concatenate((prints, prints[near])))
    return node - len(vantages), prints


def _grown(prints, max_bits):
    """Links from each fingerprint to the one that first reached it."""
    links, left = [], prints
    while len(left):
        seed, left, front = left[0], left[1:], [left[0]]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= max_bits
            found, left = left[near], left[~near]
            links += [(x, seed) for x in found.tolist()]
            front += list(found)
    return links


def linked(prints: np.ndarray, block: np.uint64, radius: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all pairs within ``max_bits`` bits, fewer than there are fingerprints in a shard.

    A shard of mutually close texts cannot be split, yet is compared in
    bounded pieces and gives one link per fingerprint, not one per pair.
    """
    todo, links, rnd = [np.unique(prints)], [], np.random.default_rng(SEED)
    while todo:
        own = todo.pop()
        if len(own) > SHARD_ROWS:
            vantage = own[rnd.integers(len(own))]
            bound = int(np.median(np.bitwise_count((own ^ vantage) & block)))
            outside, near = _split(own, vantage, block, radius, bound)
            parts = [own[~outside], own[outside | near]]
            if max(map(len, parts)) < 0.9 * len(own):
                todo += parts
                continue
        paired = np.zeros(len(own), bool)
        for at in range(0, len(own), COMPARED_ROWS):
            rows = own[at:at + COMPARED_ROWS]
            for to in range(at, len(own), SHARD_ROWS):
                near = np.bitwise_count(rows[:, None] ^ own[None, to:to + SHARD_ROWS]) <= max_bits
                near[own[None, to:to + SHARD_ROWS] == rows[:, None]] = False
                paired[at:at + COMPARED_ROWS] |= near.any(1)
                paired[to:to + SHARD_ROWS] |= near.any(0)
        links += _grown(own[paired], max_bits)
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join every two of the distinct ``fingerprint`` values within ``max_bits`` bits."""
    spark, radius = prints.sparkSession, max_bits // len(BLOCKS)
    share = min(1 / SAMPLE_SHARE, SAMPLE_ROWS / max(1, prints.count()))
    sample = np.array([r[0] for r in prints.sample(share, SEED).limit(2 * SAMPLE_ROWS).collect()], np.int64).view(np.uint64)
    depth = max(0, (len(sample) // SAMPLES_PER_LEAF).bit_length() - 1)
    trees = [fit_tree(sample, block, depth) for block in BLOCKS]

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for i, block in enumerate(BLOCKS):
                leaf, copies = leaves(own, trees[i], block, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((leaf * len(BLOCKS) + i).astype(np.int64)), pa.array(copies.view(np.int64))],
                    names=["shard", "fingerprint"])

    def compare(shard):
        block = BLOCKS[shard.column("shard")[0].as_py() % len(BLOCKS)]
        own = shard.column("fingerprint").to_numpy().view(np.uint64)
        ends = np.array(linked(own, block, radius, max_bits), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return (prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The component of near copies of every row.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (smallest
    identifier in the component) and ``component_hash`` (that row's
    ``text_hash``).  Documents with the same fingerprint are handled as one, so a
    text copied a million times costs one search.  Empty and NULL texts have
    fingerprint 0 and link like any other; NULL identifiers count as larger
    than any other.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(first))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    component = rooted.drop("first").join(firsts, "root").select("fingerprint", "first")
    return marked.join(component, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.text_hash").alias("component_hash"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component of near copies, the one with the smallest identifier.

    Rows that are equal in identifier and text stay or go together.
    """
    kept = (near_copies(docs, id_col, text_col, shingle_words, max_bits)
            .select(F.col("component_id").alias("kept_id"), F.col("component_hash").alias("kept_hash")).distinct())
    same = docs[id_col].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text_col]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi")
