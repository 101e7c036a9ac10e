"""Shares of grid cells in polygons against clipping the polygon to every cell."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakegrid.operators.coverage import covered_blocks, zonal_stats_of_polygons, zone_series
from lakegrid.sources.tables import read_table


def clipped_area(ring, x0, y0, x1, y1):
    """Area of a ring within a rectangle, one side of the rectangle after another."""
    points = [tuple(p) for p in ring[:-1]]
    for axis, limit, sign in ((0, x0, 1), (0, x1, -1), (1, y0, 1), (1, y1, -1)):
        out = []
        for a, b in zip(points, points[1:] + points[:1], strict=True):
            da, db = sign * (a[axis] - limit), sign * (b[axis] - limit)
            if da >= 0:
                out.append(a)
            if da * db < 0:
                t = da / (da - db)
                out.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        points = out
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(points, points[1:] + points[:1], strict=True))) / 2 if points else 0.0


def brute_force(parts, t, width, height):
    shares = np.zeros((height, width))
    for y in range(height):
        for x in range(width):
            box = (t[0] + x * t[1], t[3] + (y + 1) * t[5], t[0] + (x + 1) * t[1], t[3] + y * t[5])
            shares[y, x] = sum((-1 if ring else 1) * clipped_area(xy.tolist(), *box) for _, ring, xy in parts) / abs(t[1] * t[5])
    return shares


def all_shares(parts, t, width, height, block):
    found = np.zeros((height + block[1], width + 2 * block[0]))
    for bx, by, part in covered_blocks(parts, t, width, height, block):
        own = np.ones(block[::-1]) if part is None else part.reshape(block[::-1])
        found[by * block[1]:(by + 1) * block[1], bx * block[0]:(bx + 1) * block[0]] += own
    return found[:height, :width]


def star(n, centre, sizes, turn=1):
    """A made-up star-shaped ring."""
    at = [turn * 2 * math.pi * i / n for i in range(n)]
    ring = [(centre[0] + sizes[i % len(sizes)] * math.cos(a), centre[1] + sizes[i % len(sizes)] * math.sin(a)) for i, a in enumerate(at)]
    return np.array(ring + ring[:1])


@pytest.mark.parametrize("block", [(4, 4), (7, 3), (64, 64)])
def test_shares_of_odd_shapes(block):
    t, width, height = [-3.0, 0.5, 0, 4.0, 0, -0.25], 21, 17
    square = np.array([(0, 1), (2, 1), (2, 3), (0, 3), (0, 1)], float)  # on the lines between cells
    shapes = [[(3, 0, square)], [(3, 0, star(9, (1.1, 2.2), [1.7, 0.4]))], [(3, 0, star(9, (1, 2), [9, 6], -1)), (3, 1, star(5, (1, 2), [1.0]))],
              [(3, 0, star(7, (-3, 4), [2.0])), (3, 0, star(7, (7.5, 0), [1.5]))], [(3, 0, star(6, (50, 50), [2]))],
              [(3, 0, star(400, (2, 2), [1.3, 1.29]))], [(1, 0, np.array([(1.0, 1.0)]))]]
    for parts in shapes:
        polygons = [p for p in parts if p[0] == 3]
        assert all_shares(parts, t, width, height, block) == pytest.approx(brute_force(polygons, t, width, height), abs=1e-9)


def test_tiles_of_any_layout_and_odd_zones(spark, sf001):
    """Tiles that do not fit the header's blocks give the same sums; NULL and empty shapes have no cells."""
    bands = read_table(spark, sf001, "raster_bands")
    tiles, basins = read_table(spark, sf001, "raster_tiles"), read_table(spark, sf001, "watersheds").limit(9)
    empty = struct.pack("<BII", 1, 3, 0)
    odd = spark.createDataFrame([(-1, None, None), (-2, "x", empty)], "basin_id long, basin_name string, geometry binary")
    stats = lambda heads: {(r.basin_id, r.band): (r.cells, r.sum) for r in zonal_stats_of_polygons(
        basins.unionByName(odd), tiles, heads, "basin_id", stack_bands=(1, 2)).collect()}
    want, got = stats(bands), stats(bands.withColumn("block_width", F.lit(5)).withColumn("block_height", F.lit(7)))
    assert want.keys() == got.keys()
    for k, (cells, total) in want.items():
        assert got[k][0] == pytest.approx(cells) and (total is None) == (got[k][1] is None) and (total is None or got[k][1] == pytest.approx(total))
    assert want[-1, 1] == want[-2, 2] == (0, None)


def test_series_of_zones_with_gaps(spark):
    """A made-up grid of two tiles a month: one zone half beyond the grid, one over a cell without a value."""
    square = lambda x0, y0, x1, y1: struct.pack("<BIII10d", 1, 3, 1, 5, x0, y0, x1, y0, x1, y1, x0, y1, x0, y0)
    zones = spark.createDataFrame([("in", square(0.5, 0, 2, 1)), ("out", square(3, 0, 5, 2)), ("off", square(9, 9, 10, 10))], "zone string, geometry binary")
    t = [0.0, 1.0, 0.0, 2.0, 0.0, -1.0]  # four columns, two rows
    rows = [(1, 0, 0, 2, 2, [9.0, 9.0, 1.0, 4.0]), (1, 2, 0, 2, 2, [9.0, 5.0, 9.0, math.inf]), (2, 0, 0, 2, 2, [9.0, 9.0, math.nan, 4.0])]
    tiles = spark.createDataFrame([(t, *r) for r in rows], "transform array<double>, month int, x0 int, y0 int, width int, height int, cell_values array<double>")
    got = {(r.zone, r.month): (r.value, r.coverage) for r in zone_series(zones, tiles, "zone", ["month"]).collect()}
    assert got.keys() == {("in", 1), ("out", 1), ("in", 2)}
    assert got["in", 1] == pytest.approx((3.0, 1.0))
    assert got["in", 2] == pytest.approx((4.0, 1 / 1.5))
    assert got["out", 1] == pytest.approx((5.0, 0.25))
    assert zone_series(zones, tiles.limit(0), "zone", ["month"]).count() == 0
