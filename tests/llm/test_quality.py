"""The quality model on held-out labels, odd rows and its calibration."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lakegrid.llm import quality
from lakegrid.llm.jobs import document_quality


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    got = document_quality(spark, sf01)
    assert got.filter("score between 0 and 1").count() == spark.read.parquet(
        os.path.join(sf01, "documents.parquet")).count()
    row = got.join(labels, "doc_id").filter("held_out").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert row.n > 40
    assert row.right > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "fine words here", 1), (2, "é" * 500_000, 1)],
                                 "doc_id long, text string, stats int")
    stats = quality.document_statistics(docs)
    model = quality.fit(stats.withColumn("label", F.lit(None).cast("int")))
    assert [r.score for r in quality.score(stats, model).collect()] == [0.5] * 4
    model = quality.fit(stats.withColumn("label", F.lit(1)))
    assert [r.score for r in quality.score(stats, model).collect()] == [1.0] * 4
    assert quality.score(quality.document_statistics(docs.limit(0)), model).count() == 0


def test_isotonic():
    good, rows = np.array([0, 3, 1, 0, 4.]), np.array([2, 4, 2, 0, 4.])
    assert np.allclose(quality.isotonic(good, rows), [0, 4 / 6, 4 / 6, 1, 1])
    assert np.allclose(quality.isotonic(np.zeros(3), np.zeros(3)), 0.5)
