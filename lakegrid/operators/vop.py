"""Value-of-production rasters: national values spread over the lake grid, one file per commodity and currency.

Values are spread like those of :func:`lakegrid.operators.zonal.allocate_national`.
The cells of a file tile meet in one row, at most ``TILE`` by ``TILE`` of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.operators.zonal import ADMIN2_CODES, COMMODITY_BANDS, EXPOSURE_STACK, stack_cells, weigh_cells, zonal_stats
from lakegrid.sinks.cog import TILE, write_cogs
from lakegrid.sources.geotiff import read_geotiff

# Each variable with the year of its values and the rate that converts them from local currency.
VARIABLES = (
    ("vop_nominal-usd-2015", 2015, "lcu_per_usd"),
    ("vop_nominal-usd-2020", 2020, "lcu_per_usd"),
    ("vop_nominal-usd-2021", 2021, "lcu_per_usd"),
    ("vop_intld15-2015", 2015, "ppp_lcu_per_intl"),
)
NODATA = -9999.0


def national_variables(national: DataFrame, commodities=COMMODITY_BANDS, variables=VARIABLES) -> DataFrame:
    """One row per iso3c and commodity with the national value ``v<k>`` of every variable; repeated rows count once."""
    rows = national.filter(F.col("commodity").isin([c for c, _ in commodities]))
    return rows.groupBy("iso3c", "commodity").agg(*[
        F.max(F.when(F.col("year") == year, F.try_divide("value_lcu", rate))).alias(f"v{k}")
        for k, (_, year, rate) in enumerate(variables)])


def write_value_rasters(zoned: DataFrame, units: DataFrame, national: DataFrame, bands: DataFrame, out_root: str,
                        grid: str = EXPOSURE_STACK, commodities=COMMODITY_BANDS, variables=VARIABLES) -> DataFrame:
    """Write the rasters on the grid of a lake file; returns src, dst, written and error of each.

    ``src`` is ``<commodity>_<variable>``.  Cells without a value are nodata, also in a
    raster that has no value at all.
    """
    spark = zoned.sparkSession
    head = bands.filter((F.col("file_path") == grid) & (F.col("band") == 1)).select("width", "height", "transform", "crs").first()
    columns, rows = -(-head["width"] // TILE), -(-head["height"] // TILE)
    spread = [F.when(F.col("w_total") != 0, F.col(f"v{k}") * F.col("w") / F.col("w_total")).alias(f"v{k}") for k in range(len(variables))]
    cells = weigh_cells(zoned, units, national_variables(national, commodities, variables), commodities).select(
        "commodity", (F.floor(F.col("y") / TILE) * columns + F.floor(F.col("x") / TILE)).alias("k"),
        F.struct((F.col("x") % TILE).alias("x"), (F.col("y") % TILE).alias("y"), *spread).alias("cell"))
    filled = cells.groupBy("commodity", "k").agg(F.collect_list("cell").alias("cells"))
    blank = spark.range(columns * rows).select(F.col("id").alias("k"), F.explode(F.array(*[F.lit(c) for c, _ in commodities])).alias("commodity"))

    def fill(batches):
        for batch in batches:
            for row, (commodity, k) in enumerate(zip(batch.column("commodity").to_pylist(), batch.column("k").to_pylist(), strict=True)):
                y0, x0 = (int(v) * TILE for v in divmod(k, columns))
                width, height = min(TILE, head["width"] - x0), min(TILE, head["height"] - y0)
                blocks = np.full((len(variables), height, width), NODATA)
                own = batch.column("cells")[row].values
                if own is not None and len(own):
                    x, y, *values = (own.field(i).to_numpy(zero_copy_only=False) for i in range(own.type.num_fields))
                    for block, value in zip(blocks, values, strict=True):
                        block[y, x] = np.where(np.isnan(value), NODATA, value)
                place = {"band": 1, "x0": x0, "y0": y0, "width": width, "height": height}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{commodity}_{name}" for name, _, _ in variables]),
                     *[pa.array([v] * len(variables), pa.int32()) for v in place.values()],
                     pa.ListArray.from_arrays(pa.array(np.arange(len(variables) + 1, dtype=np.int32) * width * height), pa.array(blocks.ravel()))],
                    names=["file_path", *place, "cell_values"])

    tiles = blank.join(filled, ["commodity", "k"], "left").select("commodity", "k", "cells").mapInArrow(
        fill, "file_path string, band int, x0 int, y0 int, width int, height int, cell_values array<double>")
    names = [f"{c}_{name}" for c, _ in commodities for name, _, _ in variables]
    heads = spark.createDataFrame(
        [(n, 1, head["width"], head["height"], head["transform"], head["crs"], "Float64", NODATA) for n in names],
        "file_path string, band int, width int, height int, transform array<double>, crs string, dtype string, nodata double")
    targets = heads.select(F.col("file_path").alias("src"), F.concat(F.lit(out_root.rstrip("/") + "/"), "file_path", F.lit(".tif")).alias("dst"))
    return write_cogs(tiles, heads, targets)


def sum_value_rasters(written: DataFrame, tiles: DataFrame, bands: DataFrame, zones: str = ADMIN2_CODES) -> DataFrame:
    """Valid cells and their sum per unit, commodity and variable, read from the written rasters.

    A raster that could not be written stops the job, as its sums would be missing.
    """
    files = written.select("src", "dst", "error").orderBy("src").collect()  # one row a raster
    if failed := [f"{f.src}: {f.error}" for f in files if f.error]:
        raise OSError(f"value rasters not written: {'; '.join(failed)}")
    heads, own = read_geotiff(written.select(F.col("dst").alias("uri")))
    columns = ("file_path", "band", "x0", "y0", "width", "height", "cell_values")
    both = tiles.filter(F.col("file_path") == zones).select(*columns).unionByName(own.select(*columns))
    nodata = bands.select("file_path", "band", "nodata").unionByName(heads.select("file_path", "band", "nodata"))
    numbers = range(len(files))
    cells = stack_cells(both, nodata, [(zones, 1, "zone"), *((f.dst, 1, f"b{k}") for k, f in enumerate(files))])
    sums = zonal_stats(cells.withColumn("unit_code", F.col("zone").cast("long")), numbers).filter(F.col("count") > 0)
    name = F.element_at(F.array(*[F.lit(f.src) for f in files]), F.col("band") + 1)
    return sums.select("unit_code", F.substring_index(name, "_", 1).alias("commodity"),
                       F.regexp_replace(name, "^[^_]*_", "").alias("variable"), F.col("count").alias("n_cells"), F.col("sum").alias("value"))
