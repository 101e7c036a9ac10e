"""The stages one after another over a folder of tables."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
        assert rows / 2 < docs.count() <= rows
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_report_of_dropped_documents(spark, tmp_path, monkeypatch):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, None)]
    spark.createDataFrame(rows, "doc_id long, source string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("odd ones", lambda spark, docs, root: docs.filter("doc_id % 2 = 0")),
        ("small ones", lambda spark, docs, root: docs.filter("doc_id > 4")),
        ("last", None)])
    found = corpus_pipeline.dropped_by_source(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {
        ("a", 1, "odd ones", 2, 1), ("b", 1, "odd ones", 1, 1), (None, 1, "odd ones", 3, 1),
        ("a", 2, "small ones", 1, 1), (None, 2, "small ones", 2, 1)}
    assert len(found) == 5
