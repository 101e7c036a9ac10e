"""Zonal statistics of polygons without a code raster, with the exact share of each cell that a polygon covers.

Every edge of a polygon is cut where it passes from one cell to the next.  A piece
then covers part of its own cell, to its right, and all further cells of its grid
row; added up with the sign of its direction, and along each row, these parts give
every cell's share without clipping cell by cell.  The work grows with the length of
the outline in cells, and the inside of a polygon is stored as whole blocks.

Shares are kept in blocks of the raster's own tile size and meet its tiles in an equi-join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from lakegrid.functions.cells import is_valid
from lakegrid.functions.geometry import WKB_POLYGON, wkb_area, wkb_parts
from lakegrid.operators.zonal import EXPOSURE_STACK, STACK_BANDS, _layer_tiles

# Smaller shares count as none.
LEAST_SHARE = 1e-9
BATCH_BLOCKS = 256


def cut_at_lines(edges: np.ndarray, axis: int, last: int) -> np.ndarray:
    """Rows (u1, v1, u2, v2) cut wherever coordinate ``axis`` passes a whole number from 0 to ``last``."""
    a, b = edges[:, axis], edges[:, axis + 2]
    first = np.clip(np.floor(np.minimum(a, b)) + 1, 0, last + 1)
    n = np.maximum(np.clip(np.ceil(np.maximum(a, b)) - 1, -1, last) - first + 1, 0).astype(np.int64)
    row = np.repeat(np.arange(len(edges)), n + 1)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)  # from 0 in each edge
    own, count, a, b = edges[row], n[row], a[row], b[row]
    other = 1 - axis
    out = own.copy()
    for side, k in ((0, piece - 1), (2, piece)):  # the line that the piece starts at, and the one it ends at
        cut = (k >= 0) & (k < count)
        line = first[row] + np.where(a < b, k, count - 1 - k)
        t = np.divide(line - a, b - a, out=np.zeros(len(row)), where=cut)
        out[:, side + axis] = np.where(cut, line, own[:, side + axis])
        out[:, side + other] = np.where(cut, own[:, other] + t * (own[:, other + 2] - own[:, other]), own[:, side + other])
    return out


def outline_pieces(parts, transform, width: int, height: int):
    """Row, column, height and covered part of the own cell of every piece of a polygon's outline on a grid."""
    found = [np.empty((0, 5))]
    for kind, ring, xy in parts:
        if kind != WKB_POLYGON or len(xy) < 4 or not np.isfinite(xy).all():
            continue
        u, v = (xy[:, 0] - transform[0]) / transform[1], (xy[:, 1] - transform[3]) / transform[5]
        u0, v0 = u - u[0], v - v[0]
        turn = np.sign(np.sum(u0[:-1] * v0[1:] - u0[1:] * v0[:-1])) * (1 if ring else -1)  # holes take away
        edges = cut_at_lines(np.stack((u[:-1], v[:-1], u[1:], v[1:]), axis=1), 1, height)
        edges = cut_at_lines(edges, 0, width)
        found.append(np.column_stack((edges, np.full(len(edges), turn))))
    e = np.concatenate(found)
    row = np.floor((e[:, 1] + e[:, 3]) / 2).astype(np.int64)
    e, row = e[inside := (row >= 0) & (row < height)], row[inside]
    middle = np.clip((e[:, 0] + e[:, 2]) / 2, 0, width)
    column = np.floor(middle).astype(np.int64)
    down = (e[:, 3] - e[:, 1]) * e[:, 4]
    return row, column, down, down * (1 - (middle - column))


def covered_blocks(parts, transform, width: int, height: int, block: tuple[int, int]):
    """(block column, block row, shares) of each block of (columns, rows) cells that a polygon covers; None for whole blocks."""
    across, along = block
    row, column, down, own = outline_pieces(parts, transform, width, height)
    order = np.argsort(row, kind="stable")
    row, column, down, own = (x[order] for x in (row, column, down, own))
    for strip in np.unique(row // along).tolist():
        at = slice(*np.searchsorted(row, [strip * along, (strip + 1) * along]))
        first = int(column[at].min()) // across
        blocks = int(column[at].max()) // across - first + 1
        shares = np.zeros((along, blocks * across + 1))
        y, x = row[at] - strip * along, column[at] - first * across
        np.add.at(shares, (y, x), own[at])
        np.add.at(shares, (y, x + 1), down[at] - own[at])
        shares = np.clip(np.cumsum(shares, axis=1), 0, 1)
        shares[shares < LEAST_SHARE] = 0
        shares[shares > 1 - LEAST_SHARE * LEAST_SHARE] = 1
        for k in range(blocks):
            part = shares[:, k * across:(k + 1) * across]
            if part.any():
                yield first + k, strip, None if part.min() == 1 else part.ravel()


def zone_shares(zones: DataFrame, key: str, transform, width: int, height: int, block: tuple[int, int]) -> DataFrame:
    """``key``, ``bx`` and ``by`` of each block that a zone covers, its covered cells ``at`` (counted row by row) and their ``shares``.

    Both arrays are NULL where the whole block is covered.
    """
    def run(frames):
        for frame in frames:
            rows = []
            for zone, shape in zip(frame[key], frame["geometry"], strict=True):
                for bx, by, found in covered_blocks(wkb_parts(bytes(shape)), transform, width, height, block):
                    at = None if found is None else np.flatnonzero(found)
                    rows.append((zone, bx, by, at, None if at is None else found[at]))
                    if len(rows) == BATCH_BLOCKS:
                        yield pd.DataFrame(rows, columns=schema.names)
                        rows = []
            yield pd.DataFrame(rows, columns=schema.names)

    schema = StructType([zones.schema[key], StructField("bx", LongType()), StructField("by", LongType()),
                         StructField("at", ArrayType(IntegerType())), StructField("shares", ArrayType(DoubleType()))])
    return zones.select(key, "geometry").filter(F.col("geometry").isNotNull()).repartition(key).mapInPandas(run, schema)


def covered_totals(tiles: DataFrame, layer: list[str], shares: DataFrame, key: str, block: tuple[int, int]) -> DataFrame:
    """For every zone and ``layer``: ``cells`` (shares added up), ``sum`` (values times shares), ``min`` and ``max``.

    The ``cells`` of ``tiles`` are NULL where they have no value.  Tiles may have any layout; each meets the blocks that it reaches into.
    """
    across, along = block
    reached = lambda start, size, step: F.explode(F.sequence(F.floor(F.col(start) / step), F.floor((F.col(start) + F.col(size) - 1) / step)))
    placed = tiles.withColumn("bx", reached("x0", "width", across)).withColumn("by", reached("y0", "height", along)).select(
        "bx", "by", *layer, "width", "height", "cells", (F.col("x0") - F.col("bx") * across).cast("int").alias("left"),
        (F.col("y0") - F.col("by") * along).cast("int").alias("top"))

    def covered(i, k):
        x, y = i % across - F.col("left"), F.floor(i / across).cast("int") - F.col("top")
        within = (x >= 0) & (x < F.col("width")) & (y >= 0) & (y < F.col("height"))
        return F.struct(F.when(within, F.get("cells", y * F.col("width") + x)).alias("v"), F.coalesce(F.get("shares", k), F.lit(1.0)).alias("share"))

    def add(total, c):
        return F.struct((total["cells"] + c["share"]).alias("cells"), (total["sum"] + c["v"] * c["share"]).alias("sum"),
                        F.least(total["min"], c["v"]).alias("min"), F.greatest(total["max"], c["v"]).alias("max"))

    places = F.coalesce("at", F.sequence(F.lit(0), F.lit(across * along - 1)))
    none = F.lit(None).cast("double")
    start = F.struct(F.lit(0.0).alias("cells"), F.lit(0.0).alias("sum"), none.alias("min"), none.alias("max"))
    valued = F.filter(F.transform(places, covered), lambda c: c["v"].isNotNull())
    met = placed.join(shares, ["bx", "by"]).select(key, *layer, F.aggregate(valued, start, add).alias("s"))
    return met.groupBy(key, *layer).agg(F.sum("s.cells").alias("cells"), F.sum("s.sum").alias("sum"), F.min("s.min").alias("min"), F.max("s.max").alias("max"))


def zonal_stats_of_polygons(zones: DataFrame, tiles: DataFrame, bands: DataFrame, key: str, stack: str = EXPOSURE_STACK,
                            stack_bands=STACK_BANDS) -> DataFrame:
    """Statistics of a raster's valid cells in every polygon, each cell weighed by the share that the polygon covers.

    ``zones`` has a unique ``key`` and a WKB ``geometry`` in the raster's coordinates; its other columns stay,
    without the geometry.  Returns a row per zone and band with ``cells`` (sum of shares), ``sum``, ``mean``, ``min``
    and ``max``; without a valid cell, ``cells`` is 0 and the others are NULL.  Rings may start anywhere and run in either
    direction.  Zones may overlap each other and reach beyond the raster.
    """
    head = bands.filter((F.col("file_path") == stack) & (F.col("band") == stack_bands[0])).select(
        "width", "height", "transform", "block_width", "block_height").first()
    across, along = head.block_width, head.block_height
    shares = zone_shares(zones, key, list(head.transform), head.width, head.height, (across, along))
    layers = _layer_tiles(tiles, bands, [(stack, b, str(b)) for b in stack_bands]).withColumn("band", F.col("layer").cast("int"))
    found = covered_totals(layers, ["band"], shares, key, (across, along))
    every = zones.drop("geometry").withColumn("band", F.explode(F.array(*map(F.lit, stack_bands))))
    return every.join(found.filter("cells > 0"), [key, "band"], "left").select(
        *every.columns, F.coalesce("cells", F.lit(0.0)).alias("cells"), "sum", (F.col("sum") / F.col("cells")).alias("mean"), "min", "max")


def zone_series(zones: DataFrame, tiles: DataFrame, key: str, layer: list[str]) -> DataFrame:
    """The mean of every layer in every polygon, weighed by shares, and how much of the polygon has a value.

    ``tiles`` have their grid's ``transform``, the same in every row; NaN and infinite cells have no value.  Returns
    ``key``, the ``layer`` columns, ``value`` and ``coverage`` (area with a value over the polygon's area), without rows where nothing has a value.
    """
    grid = tiles.agg(F.first("transform").alias("transform"), F.max(F.col("x0") + F.col("width")).alias("width"),
                     F.max(F.col("y0") + F.col("height")).alias("height"), F.max("width").alias("across"), F.max("height").alias("along")).first()
    transform, block = list(grid.transform or [0.0, 1.0, 0.0, 0.0, 0.0, -1.0]), (grid.across or 1, grid.along or 1)
    shares = zone_shares(zones, key, transform, grid.width or 0, grid.height or 0, block)
    cells = tiles.withColumn("cells", F.transform("cell_values", lambda v: F.when(is_valid(v, F.lit(None).cast("double")), v)))
    found = covered_totals(cells, layer, shares, key, block).filter("cells > 0")
    area = F.col("cells") * abs(transform[1] * transform[5]) / F.col("zone_area")
    return found.join(zones.select(key, wkb_area("geometry").alias("zone_area")), key).select(
        key, *layer, (F.col("sum") / F.col("cells")).alias("value"), area.alias("coverage"))
