"""Crop tables and value rasters against sums over single cells in plain Python."""

from __future__ import annotations

import math

import pytest

from lakegrid.operators import crops
from lakegrid.operators.zonal import ADMIN2_CODES
from lakegrid.sources.tables import read_table


def cells_of(tiles):
    return {(t.x0 + i % t.width, t.y0 + i // t.width): v for t in tiles for i, v in enumerate(t.cell_values)
            if v is not None and math.isfinite(v) and v != -9999}


def test_codes_of_blocks_that_cross_tiles(spark):
    width = 700
    tile = lambda x0, w: (ADMIN2_CODES, 1, x0, 0, w, 2, [float((x0 + x) // 100 + 1) if x0 + x else -1.0 for _ in range(2) for x in range(w)])
    tiles = spark.createDataFrame([tile(0, 600), tile(600, 100)], "file_path string, band int, x0 int, y0 int, width int, height int, cell_values array<double>")
    bands = spark.createDataFrame([(ADMIN2_CODES, 1, -1.0)], "file_path string, band int, nodata double")
    blocks = spark.createDataFrame([(0, 0, width, 2), (0, 0, width, 2), (550, 1, 200, 2)], "x0 int, y0 int, width int, height int")
    found = {r.x0: r.codes for r in crops.codes_of_blocks(blocks, tiles, bands).collect()}
    none = int(crops.NO_UNIT)
    row = [none] + [x // 100 + 1 for x in range(1, width)]
    assert found == {0: row * 2, 550: row[550:] + [none] * 250}
