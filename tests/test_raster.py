"""Cell classes, band statistics, exact quartiles and the quality report."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

NAN = float("nan")
INF = float("inf")

BAND_SCHEMA = ("file_path string, band int, band_count int, driver string, width int, height int, crs string, "
               "transform array<double>, dtype string, nodata double, description string, "
               "block_width int, block_height int")
TILE_SCHEMA = "tile_id long, file_path string, band int, x0 int, y0 int, width int, height int, cell_values array<double>"


def make_band(spark, values_by_file, nodata_by_file, width=None, split=1):
    """Bands and tiles for small rasters made up for the tests: one band per file, one row high.

    ``split`` cuts each band into that many tiles, to show that tiling does
    not change any statistic.
    """
    bands, tiles, tid = [], [], 0
    for f, values in values_by_file.items():
        w = width or len(values)
        bands.append((f, 1, 1, "GTiff", w, len(values) // w, "WGS 84", [0.0, 1.0, 0.0, 0.0, 0.0, -1.0],
                      "Float64", nodata_by_file.get(f), None, w, 1))
        step = max(1, math.ceil(len(values) / split))
        for start in range(0, len(values), step):
            chunk = [float(v) for v in values[start:start + step]]
            tiles.append((tid, f, 1, start, 0, len(chunk), 1, chunk))
            tid += 1
    return spark.createDataFrame(bands, BAND_SCHEMA), spark.createDataFrame(tiles, TILE_SCHEMA)


def test_sample_is_exact_and_seeded(spark):
    from lakegrid.operators.sample import sample_rows, sample_size
    assert [sample_size(100, 30), sample_size(7, 1), sample_size(7, 200), sample_size(7, 0)] == [30, 1, 7, 0]
    df = spark.range(1000).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("path"))
    a = sorted(r.path for r in sample_rows(df, "path", 30, 5).collect())
    b = sorted(r.path for r in sample_rows(df, "path", 30, 5).collect())
    assert len(a) == 300 and a == b and len(set(a)) == 300


def test_report_writer_formats(spark, tmp_path):
    from lakegrid.sinks.reports import parse_format, write_report
    assert parse_format("  CSV ") == "csv" and parse_format("Parquet") == "parquet"
    with pytest.raises(ValueError):
        parse_format("json")
    df = spark.createDataFrame([Row(a=1, b="x")])
    out = str(tmp_path / "rep")
    write_report(df, out, "csv")
    write_report(df, out, "csv")
    assert spark.read.option("header", True).csv(out).count() == 1
