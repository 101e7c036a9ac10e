"""Readers for the lake tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAKE_TABLES = (
    "admin_units",
    "raster_bands",
    "raster_tiles",
    "lake_files",
    "vector_features",
    "lake_objects",
    "parquet_footers",
    "bucket_policies",
    "upload_log",
    "climate_monthly",
    "vegetation_curves",
    "national_values",
    "watersheds",
    "crop_tiles",
    "hazard_tiles",
    "crop_calendar",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one lake table as a stream of its Parquet files.

    New Parquet files landing in the table's folder arrive as new
    micro-batches.  The path is given as a one-character glob so that a table
    stored as a single file streams like a table stored as a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema(spark, root, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + f"[{path[-1]}]")
