"""Phenology jobs over the fitted vegetation curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegrid.operators import phenology as N
from lakegrid.sources.tables import read_table


def _curves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vegetation_curves")


def season_dates_der(spark: SparkSession, root: str) -> DataFrame:
    """Steepest-rise and steepest-fall dates of every fitted curve."""
    return N.season_dates_der(_curves(spark, root))


def season_dates_trs(spark: SparkSession, root: str) -> DataFrame:
    """20 and 50 percent amplitude crossing dates of every fitted curve."""
    return N.season_dates_trs(_curves(spark, root))


def fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics of every curve and the best method per pixel and season."""
    return N.fit_quality(_curves(spark, root))


def seasonal_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Rain within each season definition of the best-fitting method."""
    return N.seasonal_rainfall(_curves(spark, root))


def phenology_summary(spark: SparkSession, root: str) -> DataFrame:
    """Season date summaries per admin1 and season over well-fitted pixels."""
    return N.phenology_summary(_curves(spark, root))


def phenology_plus_rain(spark: SparkSession, root: str) -> DataFrame:
    """The published per-pixel season table."""
    return N.phenology_plus_rain(_curves(spark, root))


def publish_phenology_plus_rain(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the per-pixel season table as one Parquet file per country."""
    table = phenology_plus_rain(spark, root)
    N.write_per_country(table, out_path)
    return table


def fit_vegetation_curves(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal curves fitted to the observed vegetation index by several methods."""
    from lakegrid.operators.curvefit import fit_curves
    return fit_curves(_curves(spark, root))
