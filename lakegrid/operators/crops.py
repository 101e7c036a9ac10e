"""Crop layers by farming system: area, production and value per admin unit, and rasters of the value.

Unit codes are laid out once for each block of the crop tiles, so a tile meets its codes in one row,
and sums leave it as one row a unit.  No cell ever is a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.functions.sizing import broadcast_if_small
from lakegrid.operators.vop import NODATA, national_variables
from lakegrid.operators.zonal import ADMIN2_CODES, EXPOSURE_STACK, NAMES
from lakegrid.sinks.cog import write_cogs

# Published values: column, year of the national value, and the rate that converts it from local currency.
CROP_VALUES = (("vop_usd_2021", 2021, "lcu_per_usd"), ("vop_intld_2015", 2015, "ppp_lcu_per_intl"))
AREA, PRODUCTION = "harv-area_ha", "production_t"
BLOCK = ("x0", "y0", "width", "height")
# Tiles are matched over squares of so many cells a side.
SQUARE = 512
NO_UNIT = np.iinfo(np.int64).min


def codes_of_blocks(blocks: DataFrame, tiles: DataFrame, bands: DataFrame, zones: str = ADMIN2_CODES) -> DataFrame:
    """``codes`` of the cells of every distinct block (x0, y0, width, height), row by row; ``NO_UNIT`` where there is none."""
    nodata = bands.filter((F.col("file_path") == zones) & (F.col("band") == 1)).select("nodata").first()
    nodata = nodata and nodata[0]
    squares = lambda at, size: F.explode(F.sequence(F.floor(F.col(at) / SQUARE), F.floor((F.col(at) + F.col(size) - 1) / SQUARE)))
    placed = lambda df: df.withColumn("sx", squares("x0", "width")).withColumn("sy", squares("y0", "height"))
    own = placed(tiles.filter((F.col("file_path") == zones) & (F.col("band") == 1)).select(*BLOCK, "cell_values"))
    own = own.select("sx", "sy", F.struct(*BLOCK, "cell_values").alias("tile"))
    # A block and a tile that share several squares meet in the one that holds the first cell they share.
    meets = [(F.greatest(F.col(at), F.col(f"tile.{at}")) < F.least(F.col(at) + F.col(size), F.col(f"tile.{at}") + F.col(f"tile.{size}")))
             & (F.floor(F.greatest(F.col(at), F.col(f"tile.{at}")) / SQUARE) == F.col(square))
             for at, size, square in (("x0", "width", "sx"), ("y0", "height", "sy"))]
    met = placed(blocks.select(*BLOCK).distinct()).join(own, ["sx", "sy"]).filter(meets[0] & meets[1])

    def lay_out(frames):
        for frame in frames:
            found = []
            for x0, y0, width, height, parts in frame[[*BLOCK, "tiles"]].itertuples(index=False):
                codes = np.full((height, width), NO_UNIT)
                for part in parts:
                    cells = np.array(part["cell_values"], float).reshape(part["height"], part["width"])
                    left, top = max(x0, part["x0"]), max(y0, part["y0"])
                    right, low = min(x0 + width, part["x0"] + part["width"]), min(y0 + height, part["y0"] + part["height"])
                    cells = cells[top - part["y0"]:low - part["y0"], left - part["x0"]:right - part["x0"]]
                    valid = np.isfinite(cells) & (cells != nodata)
                    codes[top - y0:low - y0, left - x0:right - x0][valid] = cells[valid].astype(np.int64)
                found.append(codes.ravel())
            yield frame[list(BLOCK)].assign(codes=found)

    return met.groupBy(*BLOCK).agg(F.collect_list("tile").alias("tiles")).mapInPandas(
        lay_out, "x0 int, y0 int, width int, height int, codes array<long>")


def _values(cells) -> np.ndarray:
    """Cell values with NaN for all that are no values."""
    cells = np.array(cells, float)
    return np.where(np.isfinite(cells) & (cells != NODATA), cells, np.nan)


def sums_by_unit(coded: DataFrame) -> DataFrame:
    """Per crop, system and unit code: ``area``, ``production`` and ``n_production``, the number of production values."""
    kinds = "crop string, system string, variable string, unit_code long, total double, n long"

    def add_up(frames):
        for frame in frames:
            for crop, system, variable, cells, codes in frame.itertuples(index=False):
                values = _values(cells)
                units, place = np.unique(codes, return_inverse=True)
                yield pd.DataFrame({
                    "crop": crop, "system": system, "variable": variable, "unit_code": units,
                    "total": np.bincount(place, np.nan_to_num(values)), "n": np.bincount(place, ~np.isnan(values)).astype(int)})

    sums = coded.select("crop", "system", "variable", "cell_values", "codes").mapInPandas(add_up, kinds)
    of = lambda variable, column: F.coalesce(F.sum(F.when(F.col("variable") == variable, F.col(column))), F.lit(0))
    return sums.filter(F.col("unit_code") != int(NO_UNIT)).groupBy("crop", "system", "unit_code").agg(
        of(AREA, "total").alias("area"), of(PRODUCTION, "total").alias("production"), of(PRODUCTION, "n").alias("n_production"))


def value_per_tonne(sums: DataFrame, units: DataFrame, national: DataFrame, crops: list[str]) -> DataFrame:
    """Per crop and unit code: what a tonne is worth, its country's national value over its country's production.

    A column for each of ``CROP_VALUES``, NULL without a national value or any production.
    """
    countries = broadcast_if_small(units.filter(F.col("iso3c").isNotNull()).select("unit_code", "iso3c"))
    produced = sums.join(countries, "unit_code").groupBy("crop", "iso3c").agg(F.sum("production").alias("produced"))
    values = national_variables(national, [(c, None) for c in crops], CROP_VALUES).withColumnRenamed("commodity", "crop")
    rates = produced.join(values, ["crop", "iso3c"]).select("crop", "iso3c", *[
        F.try_divide(F.col(f"v{k}"), F.col("produced")).alias(name) for k, (name, _, _) in enumerate(CROP_VALUES)])
    return rates.join(countries, "iso3c").drop("iso3c")


def crop_table(sums: DataFrame, rates: DataFrame, units: DataFrame) -> DataFrame:
    """Area, production, yield and values per crop and system, and for all systems, at admin levels 0 to 2.

    Units without an entry in ``units`` are left out.  NULL names group like values.
    """
    names = [name for name, _, _ in CROP_VALUES]
    worth = [F.when(F.col("n_production") > 0, F.col("production") * F.col(n)).alias(n) for n in names]
    rows = sums.join(broadcast_if_small(units.select("unit_code", *NAMES)), "unit_code").join(rates, ["crop", "unit_code"], "left")
    rows = rows.select(*NAMES, "crop", F.explode(F.array("system", F.lit("total"))).alias("system"), "area", "production", *worth)
    country, region, district, crop, system = (F.col(c) for c in (*NAMES, "crop", "system"))
    groups = [[country, region, district, crop, system], [country, region, crop, system], [country, crop, system]]
    out = rows.groupingSets(groups, *groups[0]).agg(
        (2 - F.grouping(NAMES[1]) - F.grouping(NAMES[2])).cast("int").alias("level"),
        F.sum("area").alias("harv_area_ha"), F.sum("production").alias("production_t"), *[F.sum(n).alias(n) for n in names])
    per_hectare = F.try_divide(1000 * F.col("production_t"), F.col("harv_area_ha")).alias("yield_kg_ha")
    return out.select("level", *NAMES, "crop", "system", "harv_area_ha", "production_t", per_hectare, *names)


def write_crop_values(coded: DataFrame, rates: DataFrame, layers: list[tuple[str, str]], bands: DataFrame, out_root: str,
                      grid: str = EXPOSURE_STACK) -> DataFrame:
    """Write ``<crop>_<system>_<value>.tif`` for every layer and value on the grid of a lake file; see :func:`write_cogs`."""
    spark, names = coded.sparkSession, [name for name, _, _ in CROP_VALUES]
    known: dict = {}
    for r in rates.collect():  # one row a unit and crop
        known.setdefault(r["crop"], {})[r["unit_code"]] = [np.nan if r[n] is None else r[n] for n in names]

    def fill(frames):
        for frame in frames:
            for crop, system, x0, y0, width, height, cells, codes in frame.itertuples(index=False):
                units, place = np.unique(codes, return_inverse=True)
                worth = np.array([known.get(crop, {}).get(int(u), [np.nan] * len(names)) for u in units])[place].T * _values(cells)
                yield pd.DataFrame({
                    "file_path": [f"{crop}_{system}_{n}" for n in names], "band": 1, "x0": x0, "y0": y0, "width": width,
                    "height": height, "cell_values": list(np.where(np.isnan(worth), NODATA, worth))})

    tiles = coded.filter(F.col("variable") == PRODUCTION).select("crop", "system", *BLOCK, "cell_values", "codes").mapInPandas(
        fill, "file_path string, band int, x0 int, y0 int, width int, height int, cell_values array<double>")
    head = bands.filter((F.col("file_path") == grid) & (F.col("band") == 1)).select("width", "height", "transform", "crs").first()
    heads = spark.createDataFrame(
        [(f"{crop}_{system}_{n}", 1, *head, "Float64", NODATA) for crop, system in layers for n in names],
        "file_path string, band int, width int, height int, transform array<double>, crs string, dtype string, nodata double")
    targets = heads.select(F.col("file_path").alias("src"), F.concat(F.lit(out_root.rstrip("/") + "/"), "file_path", F.lit(".tif")).alias("dst"))
    return write_cogs(tiles, heads, targets)
