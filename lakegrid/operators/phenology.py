"""Vegetation season metrics from fitted curves: dates, fit quality, rain and summaries.

A curve is the rows of one (pixel, flag, method), ordered by day.  Every
metric is a window or an aggregation partitioned by the curve (tens of rows
each), and the per-pixel tables join on (pixel, flag), so a pixel's seasons
never meet another pixel's in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegrid.functions.stats import round_half_up
from lakegrid.functions.tdist import t_two_sided_p

CURVE = ("pixel", "flag", "method")
SEASON = ("pixel", "flag")
# Amplitude shares of the threshold dates, with their column prefixes.
THRESHOLD_SHARES = (("trs2", 0.2), ("trs5", 0.5))
# Lowest Nash-Sutcliffe efficiency a best fit needs to enter the summaries.
MIN_NSE = 0.5


def season_dates_der(curves: DataFrame) -> DataFrame:
    """Dates of the steepest rise (sos) and steepest fall (eos) of each fitted curve; ties to the earliest."""
    w = Window.partitionBy(*CURVE).orderBy("day")
    c = curves.select(*CURVE, "day", (F.col("ndvi_fit") - F.lag("ndvi_fit").over(w)).alias("rise"))
    rise, day = F.col("rise"), F.col("day")
    return c.groupBy(*CURVE).agg(
        F.min_by(day, F.when(rise > 0, F.struct(-rise, day))).alias("der_sos"),
        F.min_by(day, F.when(rise < 0, F.struct(rise, day))).alias("der_eos"))


def season_dates_trs(curves: DataFrame, shares=THRESHOLD_SHARES) -> DataFrame:
    """Dates where each curve first reaches, and after its peak first drops below, a share of its amplitude."""
    w = Window.partitionBy(*CURVE)
    f, day = F.col("ndvi_fit"), F.col("day")
    c = curves.select(*CURVE, "day", "ndvi_fit").withColumn("mn", F.min(f).over(w)).withColumn(
        "mx", F.max(f).over(w))
    c = c.withColumn("peak", F.min(F.when(f == F.col("mx"), day)).over(w))
    aggs = []
    for name, share in shares:
        thr = F.col("mn") + F.lit(share) * (F.col("mx") - F.col("mn"))
        aggs.append(F.min(F.when(f >= thr, day)).alias(f"{name}_sos"))
        aggs.append(F.min(F.when((day > F.col("peak")) & (f < thr), day)).alias(f"{name}_eos"))
    return c.groupBy(*CURVE).agg(*aggs)


def fit_quality(curves: DataFrame) -> DataFrame:
    """R, R2, NSE, RMSE and p-value of each curve against its observations, and the best method.

    Sums are JVM aggregates; only the p-value of the reduced per-curve rows
    goes through an Arrow-batched Pandas UDF.
    """
    o = F.col("ndvi_obs")
    f = F.when(o.isNotNull(), F.col("ndvi_fit"))
    agg = curves.groupBy(*CURVE).agg(
        F.count(o).alias("n"), F.covar_pop(f, o).alias("cov"), F.var_pop(o).alias("vo"), F.var_pop(f).alias("vf"),
        F.sum((o - f) * (o - f)).alias("sse"))
    n = F.col("n")
    defined = (n >= 3) & (F.col("vo") > 0) & (F.col("vf") > 0)
    r = F.when(defined, F.col("cov") / F.sqrt(F.col("vo") * F.col("vf")))
    agg = agg.withColumn("R", F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r))
    t = F.when(F.col("R") * F.col("R") >= 1, F.signum("R") * F.lit(float("inf"))).otherwise(
        F.col("R") * F.sqrt(n - 2) / F.sqrt(1 - F.col("R") * F.col("R")))
    out = agg.select(
        *CURVE, n.cast("long").alias("n"), "R", (F.col("R") * F.col("R")).alias("R2"),
        F.when(defined, 1 - F.col("sse") / (n * F.col("vo"))).alias("NSE"),
        F.when(defined, F.sqrt(F.col("sse") / n)).alias("RMSE"),
        F.when(F.col("R").isNotNull(), t_two_sided_p(t, (n - 2).cast("double"))).alias("pvalue"))
    wb = Window.partitionBy(*SEASON).orderBy(F.col("RMSE").asc_nulls_last(), F.col("method"))
    return out.withColumn("best", (F.row_number().over(wb) == 1) & F.col("RMSE").isNotNull())


def best_dates(curves: DataFrame) -> DataFrame:
    """Per (pixel, flag) with a best method: its fit statistics and its DER and threshold dates."""
    fq = fit_quality(curves).filter(F.col("best"))
    return fq.join(season_dates_der(curves), list(CURVE)).join(season_dates_trs(curves), list(CURVE))


def seasonal_rainfall(curves: DataFrame, best: DataFrame | None = None) -> DataFrame:
    """Rain of the best method's rows between each pair of season dates, both ends included."""
    best = best if best is not None else best_dates(curves)
    rows = curves.select(*CURVE, "day", "rain_mm")
    j = rows.join(best.select(*CURVE, "der_sos", "der_eos", "trs2_sos", "trs2_eos", "trs5_sos", "trs5_eos"), list(CURVE))
    day = F.col("day")

    def rain(prefix):
        lo, hi = F.col(f"{prefix}_sos"), F.col(f"{prefix}_eos")
        return F.when(F.max(lo).isNotNull() & F.max(hi).isNotNull(),
                      F.coalesce(F.sum(F.when(day.between(lo, hi), F.col("rain_mm"))), F.lit(0.0)))

    return j.groupBy(*SEASON, F.col("method").alias("meth")).agg(
        rain("der").alias("rain_der"), rain("trs2").alias("rain_trs2"), rain("trs5").alias("rain_trs5"))


def phenology_summary(curves: DataFrame, min_nse: float = MIN_NSE) -> DataFrame:
    """Season start and end summaries per admin1 and season over well-fitted pixels.

    Medians use ``percentile_disc`` (lower middle), whose buffer holds one
    count per distinct date, so it stays small however many pixels a region has.
    """
    best = fit_quality(curves).filter(F.col("best") & (F.col("NSE") >= min_nse))
    der = season_dates_der(curves)
    places = curves.groupBy(*SEASON).agg(
        F.min("admin0_name").alias("admin0_name"), F.min("admin1_name").alias("admin1_name"))
    px = best.join(der, list(CURVE)).join(places, list(SEASON)).select(
        "admin0_name", "admin1_name", "flag", F.unix_date("der_sos").alias("sos"), F.unix_date("der_eos").alias("eos"))

    def stats(c):
        return [F.date_from_unix_date(round_half_up(F.avg(c)).cast("int")).alias(f"{c}_mean"),
                F.date_from_unix_date(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("int")).alias(f"{c}_median"),
                F.date_from_unix_date(F.min(c)).alias(f"{c}_min"), F.date_from_unix_date(F.max(c)).alias(f"{c}_max")]

    return px.groupBy("admin0_name", "admin1_name", "flag").agg(
        F.count("*").alias("n_pixels"), *stats("sos"), *stats("eos"))


def phenology_plus_rain(curves: DataFrame) -> DataFrame:
    """The published per-pixel season table."""
    best = best_dates(curves)
    rain = seasonal_rainfall(curves, best)
    places = curves.groupBy(*SEASON).agg(
        F.min("admin0_name").alias("admin0_name"), F.min("admin1_name").alias("admin1_name"))
    out = best.join(rain, list(SEASON)).join(places, list(SEASON))
    return out.select(
        "pixel", "flag", "admin0_name", "admin1_name", F.col("method").alias("meth"), "der_sos", "der_eos",
        "trs2_sos", "trs2_eos", "trs5_sos", "trs5_eos", "R2", "NSE", "RMSE", "R", "pvalue",
        "rain_der", "rain_trs2", "rain_trs5")


def write_per_country(table: DataFrame, out_path: str, country_col: str = "admin0_name") -> str:
    """Write ``table`` as one Parquet file per country folder, replacing an older copy."""
    table.repartition(country_col).write.mode("overwrite").partitionBy(country_col).parquet(out_path)
    return out_path
