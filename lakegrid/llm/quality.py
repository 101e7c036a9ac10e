"""Text quality from document statistics by approximate kernel regression.

Each text is described by a few statistics (shares of character classes, word
and line repetition, lengths).  Random Fourier features turn a Gaussian kernel
over them into a linear model, ridge regression, whose normal equations are
sums that every partition adds up for itself.  Isotonic regression over score
bins then turns raw scores into the share of good documents at that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.session import cut_lineage

FEATURES = 256
RIDGE = 1e-3
BINS = 512
# The labelled rows are summed in at most so many tasks, each giving one matrix.
SUMMING_TASKS = 32
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\f\v", "\n", ".,;:'\"()-", "!?", "|", "#$%&*@<>={}[]\\/^_~`+")
CLASS_OF = np.full(256, len(CLASSES), np.uint8)  # the rest: bytes of other characters
for _i, _chars in enumerate(CLASSES):
    CLASS_OF[list(_chars.encode())] = _i
STATISTICS = len(CLASSES) + 1 + 7


def statistics(text: bytes) -> list[float]:
    """Scale-free numbers about one text; all 0 for an empty one."""
    words, lines = text.lower().split(), text.split(b"\n")
    if not words:
        return [0.0] * STATISTICS
    shares = np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 1) / len(text)
    distinct, distinct_lines = len(set(words)), len(set(lines))
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [*shares.tolist(), np.log1p(len(text)) / 10, sum(map(len, words)) / len(words) / 10,
            np.log1p(distinct) / np.log1p(len(words)), distinct / len(words), distinct_lines / len(lines),
            same / len(words), np.log1p(len(words) / len(lines)) / 10]


class Kernel:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rnd = np.random.default_rng(1)
        self.mean, self.spread = mean, np.maximum(spread, 1e-3)
        self.waves = rnd.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.phases = rnd.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.spread @ self.waves + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack((waves, np.ones((len(x), 1))))


def isotonic(good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / rows``, for bins in order; empty bins take a neighbour's."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(rows):
        blocks.append([good[i], rows[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, last]
    if not blocks:
        return np.full(len(rows), 0.5)
    ends = [b[2] for b in blocks]
    return np.array([b[0] / b[1] for b in blocks])[np.minimum(np.searchsorted(ends, np.arange(len(rows))), len(ends) - 1)]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every row; a NULL text counts as empty."""
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))],
                                             names=["doc_id", "stats"])

    return texts.mapInArrow(run, texts.select("doc_id", F.array(F.lit(0.0)).alias("stats")).schema)


def _matrix(batch) -> np.ndarray:
    return np.array(batch.column("stats").to_pylist()).reshape(-1, STATISTICS)


def fit(labelled: DataFrame):
    """A scoring function for arrays of statistics, from rows with ``stats`` and ``label`` (0 or 1)."""
    rows = cut_lineage(labelled.select("stats", F.col("label").cast("double").alias("label"))
                       .filter("label is not null").coalesce(SUMMING_TASKS))

    def summed(make) -> np.ndarray | float:
        def run(batches):
            total = sum(make(_matrix(b), b.column("label").to_numpy()) for b in batches if len(b))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])
        return sum(np.array(r.sums) for r in rows.mapInArrow(run, "sums array<double>").collect())

    moments = summed(lambda x, y: np.vstack((np.full(STATISTICS, len(x)), x.sum(0), (x * x).sum(0))))
    if np.isscalar(moments):
        return lambda x: np.full(len(x), 0.5)
    n, total, squares = moments.reshape(3, -1)
    kernel = Kernel(total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0)))

    def equations(x, y):
        z = kernel(x)
        return z.T @ np.hstack((z, y[:, None]))

    normal = summed(equations).reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(normal[:, :-1] + RIDGE * n[0] / FEATURES * np.eye(FEATURES + 1), normal[:, -1])
    place = lambda x: np.clip((kernel(x) @ weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
    good, seen = summed(lambda x, y: np.vstack((np.bincount(place(x), y, BINS), np.bincount(place(x), minlength=BINS)))
                        ).reshape(2, -1)
    shares = isotonic(good, seen)
    return lambda x: shares[place(x)]


def score(stats: DataFrame, model) -> DataFrame:
    """``doc_id`` and ``score``, the estimated chance of a good text, from ``document_statistics``."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model(_matrix(batch)), pa.float64())],
                                             names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, stats.select("doc_id", F.lit(0.0).alias("score")).schema)
