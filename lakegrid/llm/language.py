"""Language identification by the nearest of several centroids per language.

A text becomes a vector of TF-IDF weights over hashed trigrams of its UTF-8
bytes, in lower case and with everything but letters as one space.  Document
frequencies come from all learnable documents; the centroids of a language are
the clusters (spherical k-means) of a bounded sample of its documents.  The
closest centroid by cosine names the language.  A text that lies farther from
it than nearly all of the language's own documents is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
CENTROIDS = 4
# Documents of each language that are clustered, about.
SAMPLE_ROWS = 2000
# A cluster of fewer of them is an outlier, which stands for no language.
LEAST_SHARE = 0.05
# The share of a language's own documents that lie beyond its limit, and the range of cosines that a limit may take:
# few documents tell little about the rarest ones.
BEYOND_LIMIT = 0.0025
LIMITS = (0.15, 0.2)
UNKNOWN = "und"
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 22
# Lower-case ASCII letters and all bytes of other characters stay; the rest becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """How often each bucket's trigrams occur in each text."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        for at in range(0, len(text), BLOCK_BYTES):  # the last two bytes of a block start the next one
            part = b" ".join(text[max(0, at - 2):at + BLOCK_BYTES].translate(LETTERS).split())
            b = np.frombuffer(b" " + part + b" ", np.uint8).astype(np.uint32)
            code = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> np.uint32(20)
            counts[row] += np.bincount(code, minlength=BUCKETS)[:BUCKETS]
    return counts


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def weigh(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(trigram_counts(texts)) * idf)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; each start is the vector farthest from the earlier ones."""
    centres = unit_rows(vectors.mean(0, keepdims=True))
    for _ in range(min(k, len(vectors)) - 1):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = unit_rows(np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else centres[i]
                                      for i in range(len(centres))]))
    members = np.bincount((vectors @ centres.T).argmax(1), minlength=len(centres))
    return centres[members >= min(members.max(), max(2, LEAST_SHARE * len(vectors)))]


def _blocks(batch):
    for at in range(0, len(batch), BLOCK_TEXTS):
        yield batch.slice(at, BLOCK_TEXTS)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """(IDF weights, the language of each centroid, centroids, the least cosine to each), learned from rows with a language and a letter."""
    known = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.col("text").cast("binary").alias("text"))

    def frequencies(batches):
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in _blocks(batch):
                found += (trigram_counts(part.column("text").to_pylist()) > 0).sum(0)
                rows += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, found))],
                                         names=["bucket", "docs"])

    summed = {r.bucket: r.docs for r in known.mapInArrow(frequencies, "bucket long, docs long")
              .groupBy("bucket").agg(F.sum("docs").alias("docs")).collect()}  # BUCKETS + 1 rows
    idf = np.log((1 + summed.get(-1, 0)) / (1 + np.array([summed.get(i, 0) for i in range(BUCKETS)]))).astype(np.float32)

    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {lang: min(1.0, SAMPLE_ROWS / n) for lang, n in sizes.items()}, seed=1)

    def centres(group):
        vectors = np.vstack([weigh(p.column("text").to_pylist(), idf) for p in _blocks(group)])
        found = cluster(vectors)
        limit = float(np.clip(np.quantile((vectors @ found.T).max(1), BEYOND_LIMIT), *LIMITS))
        return pa.table({"lang": [group.column("lang")[0].as_py()] * len(found), "centre": found.tolist(), "limit": [limit] * len(found)},
                        schema=pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float32())), ("limit", pa.float64())]))

    rows = sorted(sample.groupBy("lang").applyInArrow(centres, "lang string, centre array<float>, limit double").collect())
    return (idf, [r.lang for r in rows], np.array([r.centre for r in rows], np.float32).reshape(-1, BUCKETS),
            np.array([r.limit for r in rows], float))


def identify(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as ``row`` with ``lang_pred``, ``score`` (cosine to the closest centroid) and ``rejected``.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected, as
    is every text if the model has no language.  Texts far from all centroids
    still get the closest language, but are rejected.  Of equally close languages,
    the first by name is taken.  Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CENTROIDS vectors per language
    legible = F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.when(legible, docs[text_col].cast("binary")).alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def run(batches):
        idf, langs, centroids, limits = shared.value
        for batch in batches:
            for part in _blocks(batch):
                texts = part.column("text").to_pylist()
                cosine = weigh([t or b"" for t in texts], idf) @ centroids.T if langs else np.zeros((len(texts), 1))
                score = np.clip(cosine.max(1), 0, 1).astype(float)
                score[[t is None for t in texts]] = 0
                rejected = (score == 0) | (score < (limits[cosine.argmax(1)] if langs else 1))
                lang = [UNKNOWN if t is None or not langs else langs[i]
                        for t, i in zip(texts, cosine.argmax(1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                    names=["row", "lang_pred", "score", "rejected"])

    return rows.mapInArrow(run, schema.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by identifier, that no model learns from; a NULL identifier is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))
