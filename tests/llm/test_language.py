"""Language identification on held-out documents and odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from lakegrid.llm import language
from lakegrid.llm.jobs import document_languages, fit_languages


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    got = document_languages(spark, sf01).join(truth, "doc_id").filter("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert got.n > 100
    assert got.right > 0.98


@pytest.fixture(scope="module")
def model(spark, sf01):
    return fit_languages(spark.read.parquet(os.path.join(sf01, "documents.parquet")))


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", None), (3, "12 ?!", "a"), (None, "the of and that", None), (4, "the of and that", "x"),
            (4, "the of and that", "x"), (5, "это совсем другой язык", None), (6, "der die und nicht " * 400_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = language.identify(docs, model).select("row.doc_id", "row.score", "lang_pred", "rejected",
                                                F.col("score").between(0, 1).alias("valid")).collect()
    assert all(r.valid for r in got)
    assert sorted(((r.doc_id, r.lang_pred, r.rejected) for r in got if r.doc_id != 5), key=str) == sorted(
        [(1, "und", True), (2, "und", True), (3, "und", True), (None, "en", False), (4, "en", False), (4, "en", False),
         (6, "de", False)], key=str)
    assert [r.rejected for r in got if r.doc_id == 5] == [True]
    assert language.identify(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = language.identify(docs, language.fit(docs)).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_a_language_that_was_not_learned_is_rejected(spark, sf01, unknown):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).filter("lang is not null").select("doc_id", "text", "lang")
    got = language.identify(docs, fit_languages(docs.filter(F.col("lang") != unknown))).filter("lang_pred <> 'und'").groupBy(
        (F.col("row.lang") == unknown).alias("other")).agg(F.avg(F.col("rejected").cast("int")).alias("share"))
    shares = {r.other: r.share for r in got.collect()}
    assert shares[True] >= 0.95
    assert shares[False] <= 0.01


def test_random_letters_are_rejected(spark, model):
    rnd = random.Random(1)
    docs = spark.createDataFrame([("".join(rnd.choices("qxzjkvwy ", k=300)),) for _ in range(50)], "text string")
    assert language.identify(docs, model).filter("not rejected").count() == 0
