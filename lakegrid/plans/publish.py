"""Publishing jobs: upload plans, the copy itself, and reports over the upload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegrid.operators import publish as P
from lakegrid.operators import uploads as U
from lakegrid.session import scratch_dir
from lakegrid.sources.tables import read_table

# Default publishing target of the hazard folder.
HAZARD_ROOT = "/data/lake/hazard/"
STAGING_BUCKET = "lake-staging"
HAZARD_PREFIX = "domain=hazard"


def upload_plan(spark: SparkSession, root: str, local_root: str = HAZARD_ROOT, bucket: str = STAGING_BUCKET,
                prefix: str = HAZARD_PREFIX) -> DataFrame:
    """Bucket keys for publishing a local folder, collisions and preview flagged; nothing copied."""
    return P.plan_keys(read_table(spark, root, "lake_files"), local_root, bucket, prefix)


def publish_files(spark: SparkSession, root: str, target_root: str | None = None, local_root: str = HAZARD_ROOT,
                  bucket: str = STAGING_BUCKET, prefix: str = HAZARD_PREFIX) -> DataFrame:
    """Copy the planned files to their keys under ``target_root`` (one folder per bucket).

    Colliding targets are refused rather than overwritten.  With no
    ``target_root`` the copy goes to a fresh folder under the session's
    shared checkpoint folder.  The outcome table is materialised once, so
    reading it again does not copy again.
    """
    target_root = (target_root or scratch_dir(spark, "publish")).rstrip("/")
    plan = upload_plan(spark, root, local_root, bucket, prefix)
    runnable = plan.filter(~F.col("collision")).select(
        "src", F.regexp_replace("dst", r"^s3://", target_root + "/").alias("dst"))
    copied = P.copy_files(runnable)
    refused = plan.filter(F.col("collision")).select(
        "src", "dst", F.lit(False).alias("success"), F.lit(0).alias("attempts"), F.lit(0).cast("long").alias("bytes"),
        F.lit("collision").alias("error"), F.lit(0.0).alias("seconds"))
    out_path = target_root + "/_outcomes"
    copied.unionByName(refused).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def upload_final_status(spark: SparkSession, root: str) -> DataFrame:
    """Final verified outcome of every uploaded file."""
    return U.upload_final_status(read_table(spark, root, "upload_log"))


def publish_report(spark: SparkSession, root: str) -> DataFrame:
    """One report row per upload run."""
    return U.run_report(read_table(spark, root, "upload_log"))


def write_publish_report(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the upload report as JSON lines, replacing an older one; bucket access is untouched."""
    report = publish_report(spark, root)
    report.write.mode("overwrite").json(out_path)
    return report


def publish_resume(spark: SparkSession, root: str) -> DataFrame:
    """Files still to send after a stopped or partly failed run."""
    return U.resume_plan(read_table(spark, root, "upload_log"))


def resume_upload(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Copy only the files still to send, to ``<target_root>/<bucket>/<s3_key>``, verifying sizes.

    Files that already succeeded are never in the resume list, so running
    this again after it completed copies nothing new.
    """
    target_root = (target_root or scratch_dir(spark, "resume")).rstrip("/")
    todo = U.resume_plan(read_table(spark, root, "upload_log")).select(
        F.col("local_path").alias("src"),
        F.concat(F.lit(target_root + "/"), F.col("bucket"), F.lit("/"), F.col("s3_key")).alias("dst"))
    out_path = target_root + "/_outcomes"
    P.copy_files(todo).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def publish_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Files the log calls uploaded, checked against the listing."""
    return U.reconcile(read_table(spark, root, "upload_log"), read_table(spark, root, "lake_objects"))
