"""From raw documents to packed training sequences.

Documents without a recognised language go first, then exact copies, near
copies and documents that hold benchmark passages; what is left is packed into
sequences.  Each stage takes (spark, docs, folder of tables) and works on all
that the stage before it kept.  ``run`` stores each stage's result in the
shared checkpoint folder, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegrid.llm import decontamination, exact_dedup, jobs, language, packing, simhash
from lakegrid.session import scratch_dir
from lakegrid.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach."""
    return language.identify(docs, jobs.fit_languages(docs)).filter("not rejected").select("row.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space apart."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def keep_unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_file(jobs.PACKING_VOCABULARY)))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_near_copy),
    ("benchmark", keep_unseen_by_benchmark),
    ("packing", pack_sequences),
]


def stage_results(spark: SparkSession, sf_dir: str, stages=None) -> Iterator[tuple[str, DataFrame]]:
    """The stored result of each stage in turn, by its name; all of ``STAGES`` unless others are given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES if stages is None else stages:
        folder = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    *_, (_, packed) = stage_results(spark, sf_dir)
    return packed


def dropped_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each source loses to each cleaning stage: how many documents reach the stage and how many it drops.

    One row per source and stage that any of its documents reach, numbered in the order of the
    stages.  Documents without a source count together under NULL; an empty table gives no rows.
    """
    counted = lambda docs, step, column: docs.groupBy("source").agg(F.count("*").alias(column)).withColumn("step", F.lit(step))
    docs, counts = read_table(spark, sf_dir, "documents"), []
    cleaning = STAGES[:-1]
    for step, (_, kept) in enumerate(stage_results(spark, sf_dir, cleaning), 1):
        counts += [counted(docs, step, "n_reached"), counted(kept, step, "n_kept")]
        docs = kept
    both = functools.reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), counts)
    names = F.array(*[F.lit(name) for name, _ in cleaning])
    return both.groupBy("source", "step").agg(
        F.sum("n_reached").alias("n_reached"), F.coalesce(F.sum("n_kept"), F.lit(0)).alias("n_kept")).select(
        "source", "step", F.element_at(names, F.col("step")).alias("stage"), "n_reached", (F.col("n_reached") - F.col("n_kept")).alias("n_dropped"))
