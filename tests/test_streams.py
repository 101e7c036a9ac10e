"""Incremental jobs: new files arrive between runs; a rerun on the same state adds nothing twice."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from lakegrid.streaming.incremental import read_result, write_batch

TABLES = ("raster_bands", "raster_tiles", "parquet_footers", "vector_features", "admin_units")


def _rows(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


@pytest.fixture()
def lake(tmp_path, sf001):
    """A copy of the smallest tables in which the listing tables are folders that can grow."""
    root = tmp_path / "lake"
    root.mkdir()
    for t in TABLES:
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), root / f"{t}.parquet")
    halves = {}
    for t in ("lake_files", "lake_objects", "upload_log"):
        table = pq.read_table(os.path.join(sf001, f"{t}.parquet"))
        (root / f"{t}.parquet").mkdir()
        n = table.num_rows // 2
        pq.write_table(table.slice(0, n), root / f"{t}.parquet" / "part-0.parquet")
        halves[t] = table.slice(n)
    return str(root), halves


def _land_second_half(root, halves):
    for t, rest in halves.items():
        pq.write_table(rest, os.path.join(root, f"{t}.parquet", "part-1.parquet"))


def test_only_a_missing_result_counts_as_empty(spark, tmp_path):
    missing = f"file://{tmp_path}/result"
    assert read_result(spark, missing, "id int").count() == 0
    (tmp_path / "result" / "batch=0" / "_temporary").mkdir(parents=True)  # what an interrupted write leaves behind
    assert read_result(spark, missing, "id int").count() == 0
    write_batch(spark.createDataFrame([(7,)], "id int"), missing, 0)
    assert [tuple(r) for r in read_result(spark, missing, "id int").collect()] == [(7, 0)]
    with pytest.raises(Exception, match="nostore"):  # a store that cannot be read
        read_result(spark, "nostore://bucket/result", "id int")
