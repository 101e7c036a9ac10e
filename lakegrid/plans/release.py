"""The whole lake converted into one release folder and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegrid.functions.paths import base_name
from lakegrid.operators import convert as V
from lakegrid.operators.publish import copy_files
from lakegrid.plans.conversion import batch_convert_cog, batch_convert_geoparquet, under_root
from lakegrid.session import scratch_dir
from lakegrid.sources.files import read_footers
from lakegrid.sources.geotiff import read_geotiff

RELEASE_FOLDER = "/data/release"
RELEASE_PREFIX = "s3://lake-public/release/"


def lake_release(spark: SparkSession, root: str, out_root: str | None = None, bucket_root: str | None = None,
                 overwrite: bool = True, **options) -> DataFrame:
    """Every raster and vector file of the lake with its release target, outcome, published copy and number of items.

    Rasters become COGs and first vector layers GeoParquet files in ``RELEASE_FOLDER`` below ``out_root``.  What is
    converted is copied to its key, with a check of its size, below ``bucket_root``, which stands for the buckets
    (both default to fresh folders under the shared checkpoint folder).  A file of an earlier release is replaced in
    one step once its successor is complete.  ``items`` are the bands or features that the written file holds.
    ``options`` choose the sources, as in :func:`lakegrid.operators.convert.raster_plan`.

    Counts of converted, failed and refused files are stored as ``_summary`` beside the outcomes of this run.
    """
    out_root = (out_root or scratch_dir(spark, "release")).rstrip("/")
    bucket_root = (bucket_root or scratch_dir(spark, "release-buckets")).rstrip("/")
    run = scratch_dir(spark, "release-run")
    batches = {"raster": batch_convert_cog, "vector": batch_convert_geoparquet}
    done = None
    for kind, convert in batches.items():
        part = convert(spark, root, out_root, overwrite=overwrite, out_folder=RELEASE_FOLDER, **options).withColumn("kind", F.lit(kind))
        V.summary(part, kind).write.mode("append").parquet(f"{run}/_summary")
        done = part if done is None else done.unionByName(part)

    files = done.filter("success").select("src", "kind", under_root(out_root, F.col("dst")).alias("uri"),
                                          F.concat(F.lit(RELEASE_PREFIX), base_name(F.col("dst"))).alias("s3_uri"))
    copied = copy_files(files.select(F.col("uri").alias("src"), F.regexp_replace("s3_uri", "^s3://", bucket_root + "/").alias("dst")))
    copied.write.parquet(f"{run}/copies")
    bands, _ = read_geotiff(files.filter("kind = 'raster'").select("uri"))
    items = bands.filter("error is null").groupBy(F.col("file_path").alias("uri")).agg(F.count("*").alias("items")).unionByName(
        read_footers(files.filter("kind = 'vector'").select("uri")).filter("error is null").select("uri", F.col("num_rows").alias("items")))
    sent = spark.read.parquet(f"{run}/copies").filter("success").select(F.col("src").alias("uri"))
    known = files.join(items, "uri").join(sent, "uri").select("src", "s3_uri", "items")
    done.join(known, "src", "left").select(
        "src", "kind", "dst", F.when(F.col("success") & F.col("items").isNull(), "failed").otherwise(F.col("outcome")).alias("outcome"),
        "s3_uri", "items").write.parquet(f"{run}/release")
    return spark.read.parquet(f"{run}/release")
