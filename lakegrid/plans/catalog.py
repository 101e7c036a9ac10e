"""Catalog jobs over the bucket listing and the Parquet footers.

Every job reads ``lake_objects`` (and ``parquet_footers`` where it needs
GeoParquet facts) and reduces the listing to distinct objects first, since
paged listings repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegrid.operators import catalog as C
from lakegrid.sources.tables import read_table

# Query box (lon/lat degrees) and period of the catalog search job.
SEARCH_BOX = (10.0, -2.0, 14.0, 2.0)
SEARCH_PERIOD = ("2024-01-01 00:00:00", "2024-12-31 23:59:59.999999")
# Period and properties of the datasets listed for each country.
FINAL_PERIOD = ("2024-01-01 00:00:00", "2025-12-31 23:59:59.999999")
FINAL_DATASETS = {"processing": "final"}


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct objects of the lake buckets with their S3 URI, folder markers included."""
    return C.list_objects(read_table(spark, root, "lake_objects"))


def lake_path_index(spark: SparkSession, root: str) -> DataFrame:
    """The lake's key=value path segments as columns, with file name and S3 path."""
    return C.path_index(read_table(spark, root, "lake_objects"))


def parquet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Columns, row counts and GeoParquet facts of every Parquet object, from footers."""
    return C.parquet_info(read_table(spark, root, "parquet_footers"))


def catalog_assets(spark: SparkSession, root: str) -> DataFrame:
    """One catalog asset per object with a cataloged extension."""
    parquet = C.parquet_info(read_table(spark, root, "parquet_footers"))
    return C.catalog_assets(read_table(spark, root, "lake_objects"), parquet)


def catalog_tree(spark: SparkSession, root: str) -> DataFrame:
    """Root, domain catalogs and (domain, type) collections with object counts."""
    return C.catalog_tree(read_table(spark, root, "lake_objects"))


def search_catalog(spark: SparkSession, root: str, box=SEARCH_BOX, period=SEARCH_PERIOD) -> DataFrame:
    """GeoParquet datasets meeting the box and modified within the period."""
    parquet = C.parquet_info(read_table(spark, root, "parquet_footers"))
    return C.search_catalog(parquet, read_table(spark, root, "lake_objects"), box, period[0], period[1])


def country_datasets(spark: SparkSession, root: str, period=FINAL_PERIOD, properties=FINAL_DATASETS) -> DataFrame:
    """For every country, the GeoParquet datasets that cover it, among those with the given properties and period."""
    shown = ("domain", "type", "region", "time", "variable")
    parquet = C.parquet_info(read_table(spark, root, "parquet_footers")).filter("crs = 4326")
    found = C.search_catalog(parquet, read_table(spark, root, "lake_objects"), None, *period, properties, shown)
    return C.datasets_by_country(found, read_table(spark, root, "admin_units")).select(
        "unit_code", "admin0_name", "uri", *shown, "last_modified", "num_rows")


def layer_index(spark: SparkSession, root: str) -> DataFrame:
    """Hazard-exposure layer names parsed into their parts."""
    return C.layer_index(read_table(spark, root, "lake_objects"))


def lake_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Object counts, bytes and latest change per bucket, domain and type."""
    return C.inventory_summary(read_table(spark, root, "lake_objects"))


def write_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write one STAC JSON document per catalog node and item, with relative links.

    Documents go below ``out_root`` (default: a fresh folder under the shared
    checkpoint folder); the returned table lists them and is stored once, so
    reading it again does not rewrite the catalog.
    """
    from lakegrid.session import scratch_dir
    from lakegrid.sinks.stac import catalog_documents, write_documents

    out_root = (out_root or scratch_dir(spark, "catalog")).rstrip("/")
    tree = catalog_tree(spark, root)
    assets = catalog_assets(spark, root)
    written = write_documents(catalog_documents(tree, assets), out_root)
    listing = out_root + "/_documents"
    written.write.mode("overwrite").parquet(listing)
    return spark.read.parquet(listing)
