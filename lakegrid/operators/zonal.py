"""Zonal statistics and exposure analytics over co-registered rasters.

The lake keeps an exposure stack (several bands) and an admin2 code raster
on one grid.  Cells of different layers pair by (x, y).  Layers are stored
as tiles, and tiles of different layers usually share their block layout,
so pairing is done per tile: tiles at the same offset and size are grouped
(one small group of one array per layer) and zipped cell by cell inside the
task.  Only tiles whose layout differs fall back to pairing single cells by
(x, y).  Either way each cell is shuffled at most once, inside an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.functions.cells import is_valid
from lakegrid.functions.geometry import wkb_area
from lakegrid.functions.sizing import broadcast_if_small

# The lake's exposure stack and admin2 code grid.
EXPOSURE_STACK = "/data/lake/exposure/stack/global/exposure_stack_v3.tif"
ADMIN2_CODES = "/data/lake/boundaries/admin/global/admin2_codes.tif"
STACK_BANDS = (1, 2, 3, 4, 5, 6, 7, 8)

# Band of each commodity's allocation weight in the stack.
COMMODITY_BANDS = (("maize", 1), ("cattle", 2), ("sheep", 3), ("goat", 4))
ALLOCATION_YEAR = 2020
RURAL_POPULATION_BAND = 5
CROP_PRODUCTION_BAND = 1

NAMES = ("admin0_name", "admin1_name", "admin2_name")

_TILE = ("x0", "y0", "width", "height")


def _layer_tiles(tiles: DataFrame, bands: DataFrame, layers) -> DataFrame:
    """Tiles of the wanted (file, band) layers, cells masked to valid values (NULL otherwise).

    ``layers`` is a list of (file, band, name).  The per-layer nodata values
    (one header row per layer) are broadcast after a size check.
    """
    wanted = tiles.sparkSession.createDataFrame([(f, b, n) for f, b, n in layers], "file_path string, band int, layer string")
    heads = broadcast_if_small(bands.select("file_path", "band", "nodata").join(
        F.broadcast(wanted), ["file_path", "band"]), bounded_by=bands)
    # Stated as values, the files and bands reach the Parquet scan, which then skips all other rasters.
    t = tiles.filter(F.col("file_path").isin(sorted({f for f, _, _ in layers}))
                     & F.col("band").isin(sorted({b for _, b, _ in layers}))).join(heads, ["file_path", "band"])
    masked = F.transform("cell_values", lambda v: F.when(is_valid(v, F.col("nodata")), v))
    return t.select("layer", *_TILE, masked.alias("cells"))


def stack_cells(tiles: DataFrame, bands: DataFrame, layers) -> DataFrame:
    """One row per grid cell with one column per layer: its valid value or NULL.

    ``layers`` is a list of (file, band, column name).  Cells missing from a
    layer are NULL there.
    """
    names = [n for _, _, n in layers]
    lt = _layer_tiles(tiles, bands, layers)
    groups = lt.groupBy(*_TILE).agg(
        F.map_from_entries(F.collect_list(F.struct("layer", "cells"))).alias("m"), F.count("*").alias("k"))
    complete = groups.filter(F.col("k") == len(names))
    zipped = complete.select(*_TILE, F.posexplode(F.arrays_zip(*[F.col("m")[n].alias(n) for n in names])).alias("i", "c"))
    aligned = zipped.select(
        (F.col("x0") + F.col("i") % F.col("width")).cast("int").alias("x"),
        (F.col("y0") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("y"),
        *[F.col("c")[n].alias(n) for n in names])
    # Tiles whose layout is not shared by every layer: their cells pair one by one on (x, y).
    # They come from the same grouped rows (the grouping shuffle is reused), never from a re-read.
    loose = groups.filter(F.col("k") != len(names)).select(*_TILE, F.explode("m").alias("layer", "cells"))
    cells = loose.select("layer", "x0", "y0", "width", F.posexplode("cells").alias("i", "v")).select(
        "layer", (F.col("x0") + F.col("i") % F.col("width")).cast("int").alias("x"),
        (F.col("y0") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("y"), "v")
    unaligned = cells.groupBy("x", "y").agg(*[F.max(F.when(F.col("layer") == n, F.col("v"))).alias(n) for n in names])
    return aligned.unionByName(unaligned)


def zoned_stack(tiles: DataFrame, bands: DataFrame, stack_bands=STACK_BANDS, stack=EXPOSURE_STACK,
                zones=ADMIN2_CODES) -> DataFrame:
    """Stack cells with the unit code of their valid zone cell (``unit_code``) and bands ``b<k>``."""
    layers = [(zones, 1, "zone")] + [(stack, b, f"b{b}") for b in stack_bands]
    cells = stack_cells(tiles, bands, layers)
    return cells.withColumn("unit_code", F.col("zone").cast("long")).drop("zone")


def zonal_stats(zoned: DataFrame, stack_bands=STACK_BANDS) -> DataFrame:
    """Count, sum, mean, min and max of valid cells per (unit_code, band).

    Every unit held by a valid zone cell gets a row per band, with a count of
    0 and NULL moments where no value cell is valid.
    """
    held = zoned.filter(F.col("unit_code").isNotNull())
    long = held.select("unit_code", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"b{b}").alias("v")) for b in stack_bands])).alias("c"))
    return long.groupBy("unit_code", F.col("c.band").alias("band")).agg(
        F.count("c.v").alias("count"), F.sum("c.v").alias("sum"), F.avg("c.v").alias("mean"),
        F.min("c.v").alias("min"), F.max("c.v").alias("max"))


def admin_rollup(values: DataFrame, units: DataFrame, value_col: str, out_col: str = "value") -> DataFrame:
    """Totals of ``value_col`` per unit rolled up to admin levels 2, 1 and 0, with no grand total.

    ``values`` holds ``unit_code`` and ``value_col``; units join their names
    (units without names are left out).  NULL names group like values; the
    level comes from the grouping id, not from the names.
    """
    named = values.join(broadcast_if_small(units.select("unit_code", *NAMES)), "unit_code")
    gid = F.grouping_id()
    out = named.rollup(*NAMES).agg(F.sum(value_col).alias(out_col), gid.alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 0)
    return out.filter(F.col("_gid") != 7).select(*NAMES, level.cast("int").alias("level"), out_col)


def stats_by_level(stats: DataFrame, units: DataFrame) -> DataFrame:
    """Zonal counts and sums of every band added up to admin levels 1 and 0.

    NULL names group like values, so ``level`` tells a level 0 row from a level 1 row
    without a name.  A sum is NULL when no cell was counted.
    """
    names = broadcast_if_small(units.select("unit_code", "admin0_name", "admin1_name"))
    a0, a1, band = (F.col(c) for c in ("admin0_name", "admin1_name", "band"))
    return stats.join(names, "unit_code").groupingSets([[a0, a1, band], [a0, band]], a0, a1, band).agg(
        (1 - F.grouping("admin1_name")).cast("int").alias("level"), F.sum("count").alias("count"), F.sum("sum").alias("sum")
    ).select("level", "admin0_name", "admin1_name", F.col("band").cast("int").alias("band"), "count", "sum")


def reallocate_disputed(zonal: DataFrame, units: DataFrame) -> DataFrame:
    """Per (iso3c, band): own units' sums, those of the disputed units it claims, their total, and the mean of all.

    A disputed unit counts in full for each country that claims it and for no other.
    ``mean`` weights the units' means by their planar areas.  Sums are 0, and the mean
    NULL, where no unit has a value.
    """
    disputed = F.col("claimed_by").isNotNull()
    countries = F.when(disputed, F.array_distinct("claimed_by")).otherwise(F.array("iso3c"))
    places = units.select("unit_code", disputed.alias("disputed"), wkb_area("geometry").alias("area"),
                          F.explode(countries).alias("iso3c")).filter(F.col("iso3c").isNotNull())
    own, claimed = F.when(~F.col("disputed"), F.col("sum")), F.when(F.col("disputed"), F.col("sum"))
    known_area = F.when(F.col("mean").isNotNull(), F.col("area"))
    out = zonal.join(broadcast_if_small(places, bounded_by=units), "unit_code").groupBy("iso3c", "band").agg(
        F.coalesce(F.sum(own), F.lit(0.0)).alias("own_sum"), F.coalesce(F.sum(claimed), F.lit(0.0)).alias("disputed_sum"),
        F.try_divide(F.sum(F.col("mean") * F.col("area")), F.sum(known_area)).alias("mean"))
    return out.select("iso3c", F.col("band").cast("int").alias("band"), "own_sum", "disputed_sum",
                      (F.col("own_sum") + F.col("disputed_sum")).alias("total"), "mean")


def split_by_mask(zoned: DataFrame, cattle_band: int = 2, mask_band: int = 7, rural_band: int = 5,
                  urban_band: int = 6) -> DataFrame:
    """Cattle split by the highland mask, and rural, urban and total people, per unit."""
    held = zoned.filter(F.col("unit_code").isNotNull())
    mask, cattle = F.col(f"b{mask_band}"), F.col(f"b{cattle_band}")
    z = F.lit(0.0)
    agg = held.groupBy("unit_code").agg(
        F.coalesce(F.sum(F.when(mask == 1, cattle)), z).alias("cattle_highland"),
        F.coalesce(F.sum(F.when(mask == 0, cattle)), z).alias("cattle_tropical"),
        F.coalesce(F.sum(f"b{rural_band}"), z).alias("pop_rural"),
        F.coalesce(F.sum(f"b{urban_band}"), z).alias("pop_urban"))
    return agg.withColumn("pop_total", F.col("pop_rural") + F.col("pop_urban"))


def species_share(zoned: DataFrame, a_band: int = 3, b_band: int = 4) -> DataFrame:
    """Per unit, sums of two species over cells where both are valid, and a / (a + b)."""
    held = zoned.filter(F.col("unit_code").isNotNull())
    both = F.col(f"b{a_band}").isNotNull() & F.col(f"b{b_band}").isNotNull()
    agg = held.groupBy("unit_code").agg(
        F.sum(F.when(both, F.col(f"b{a_band}"))).alias("sheep"), F.sum(F.when(both, F.col(f"b{b_band}"))).alias("goat"))
    agg = agg.select("unit_code", F.coalesce("sheep", F.lit(0.0)).alias("sheep"), F.coalesce("goat", F.lit(0.0)).alias("goat"))
    return agg.withColumn("share", F.try_divide(F.col("sheep"), F.nullif(F.col("sheep") + F.col("goat"), F.lit(0.0))))


def national_rows(national: DataFrame, year: int = ALLOCATION_YEAR, commodities=COMMODITY_BANDS) -> DataFrame:
    """National values of the allocated commodities in one year; repeated rows once."""
    names = [c for c, _ in commodities]
    return national.dropDuplicates(["iso3c", "commodity", "year"]).filter(
        (F.col("year") == year) & F.col("commodity").isin(names))


def weigh_cells(zoned: DataFrame, units: DataFrame, values: DataFrame, commodities=COMMODITY_BANDS) -> DataFrame:
    """Cells with a weight ``w``, their country's total weight ``w_total`` and its row of ``values``.

    ``values`` has one row per iso3c and commodity.  The totals are a partial
    aggregation of one row per country and commodity, joined back by broadcast, so a
    country holding a large share of the cells never lands in one task.
    """
    countries = broadcast_if_small(units.filter(F.col("claimed_by").isNull() & F.col("iso3c").isNotNull())
                                   .select("unit_code", "iso3c"))
    cells = zoned.filter(F.col("unit_code").isNotNull()).join(countries, "unit_code")
    weights = cells.select("x", "y", "unit_code", "iso3c", F.explode(F.array(*[
        F.struct(F.lit(c).alias("commodity"), F.col(f"b{b}").alias("w")) for c, b in commodities])).alias("c")).select(
        "x", "y", "unit_code", "iso3c", "c.commodity", "c.w").filter(F.col("w").isNotNull())
    weights = weights.join(broadcast_if_small(values), ["iso3c", "commodity"])
    totals = broadcast_if_small(weights.groupBy("iso3c", "commodity").agg(F.sum("w").alias("w_total")),
                                bounded_by=values)
    return weights.join(totals, ["iso3c", "commodity"])


def allocate_national(zoned: DataFrame, units: DataFrame, national: DataFrame,
                      commodities=COMMODITY_BANDS, year: int = ALLOCATION_YEAR) -> DataFrame:
    """Spread each country's national value over its cells in proportion to a weight band."""
    values = national_rows(national, year, commodities).select(
        "iso3c", "commodity", F.col("value_lcu").alias("national_lcu"), "lcu_per_usd")
    value = F.when(F.col("w_total") != 0, F.col("national_lcu") * F.col("w") / F.col("w_total"))
    return weigh_cells(zoned, units, values, commodities).select(
        "x", "y", "unit_code", "iso3c", "commodity", value.alias("value_lcu"), "lcu_per_usd")
