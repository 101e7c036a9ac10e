"""Cell classification and raster geometry expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance of the nodata comparison: |value - nodata| below it is nodata.
NODATA_TOLERANCE = 1e-6

VALID, NODATA, NAN = "valid", "nodata", "nan"


def is_nonfinite(value: Column) -> Column:
    """NaN, +Inf or -Inf."""
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def is_nodata(value: Column, nodata: Column) -> Column:
    """Finite value within the tolerance of a declared nodata value.

    A NaN nodata matches nothing here: NaN cells are already non-finite.
    """
    return nodata.isNotNull() & ~F.isnan(nodata) & (F.abs(value - nodata) < F.lit(NODATA_TOLERANCE))


def cell_class(value: Column, nodata: Column) -> Column:
    """'nan' for non-finite cells, then 'nodata', else 'valid' (in that order)."""
    return F.when(is_nonfinite(value), F.lit(NAN)).when(is_nodata(value, nodata), F.lit(NODATA)).otherwise(F.lit(VALID))


def is_valid(value: Column, nodata: Column) -> Column:
    return ~is_nonfinite(value) & ~F.coalesce(is_nodata(value, nodata), F.lit(False))


def valid_values(values: Column, nodata: Column) -> Column:
    """The valid cells of an array of cell values, in order."""
    return F.filter(values, lambda v: ~is_nonfinite(v) & ~F.coalesce(is_nodata(v, nodata), F.lit(False)))
