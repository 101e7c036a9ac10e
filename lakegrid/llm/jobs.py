"""The corpus operations run over a folder of tables, each returning one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegrid.llm import (
    alignment, decontamination, exact_dedup, language, license_scan, packing, quality, secret_scan, simhash, token_counts,
    url_filter, warc,
)
from lakegrid.session import cut_lineage, scratch_dir
from lakegrid.sources.tables import read_table


PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTED_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
# Sites of interest: organisations, but not their Spanish pages and first English ones, and French pages of companies.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
GOOD_SCORE = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many secrets of each kind its text holds, and where."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in secret_scan.RULES],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every page to WARC bundles in ``folder`` and return what their records say when read back."""
    index = warc.write_bundles(warc.classify_payloads(read_table(spark, root, "pages")), folder or scratch_dir(spark, "warc"))
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the chance that its text is good, learned from the labels of four fifths of them."""
    stats = cut_lineage(quality.document_statistics(read_table(spark, root, "documents")))
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(stats.filter(~language.held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return quality.score(stats, model).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def fit_languages(docs: DataFrame):
    """The language model of a documents table, learned from the documents that are not held out."""
    return language.fit(docs.filter(~language.held_out(docs["doc_id"])))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its language, learned from the languages of four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.drop("lang"), fit_languages(docs))
    return found.select("row.doc_id", language.held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    docs = read_table(spark, root, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file(PACKING_VOCABULARY), with_ids=False))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the license notices in its text, and where."""
    found = license_scan.find_licenses(read_table(spark, root, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licenses.name")).alias("license_ids"), "licenses")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the document that stays for its text, and how many share it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return exact_dedup.group_copies(docs, carried=["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many of its words lie in passages of the benchmark, and whose."""
    found = decontamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its bytes and tokens, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file(COUNTED_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its SimHash fingerprint and the component of near copies it belongs to."""
    found = simhash.near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how its tokens in two vocabularies lie over each other, and how common their links are."""
    pieces = tokenizer_file(COUNTED_MODEL)
    found = alignment.align(read_table(spark, root, "documents"), tokenizer_file(BYTE_LEVEL_VOCABULARY), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = scratch_dir(spark, "token-alignment")
    found.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"),
                 "links").write.parquet(folder)
    return alignment.weigh_links(spark.read.parquet(folder), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """For every page: the host and path of its URL, and the rule that allows or blocks it."""
    found = url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return found.select("row.page_id", "host", "path", "rule", "verdict")
