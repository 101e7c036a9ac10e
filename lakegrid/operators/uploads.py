"""Upload logs as tables: final outcome per file, run reports, resumes and reconciliation.

A log row is one attempt to send one file of one upload run.  Rows shipped
twice are exact copies, so attempts are first reduced to one row per
(upload_id, local_path, attempt).  Every per-file or per-run figure is then
a single hash aggregation keyed by the file or the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegrid.functions.paths import s3_uri

FILE_KEY = ("upload_id", "local_path")
ATTEMPT_KEY = ("upload_id", "local_path", "attempt")
SIZE_MISMATCH = "size mismatch"
FILE_NOT_FOUND = "file not found"
# Number of succeeded URIs a run report shows as examples.
EXAMPLE_URIS = 10


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt; repeated shipments of a log row are dropped."""
    return log.dropDuplicates(list(ATTEMPT_KEY))


def final_status(log: DataFrame) -> DataFrame:
    """Final verified outcome per file of each upload run.

    The final attempt is the highest one; the file succeeded only when that
    attempt reports success and sent exactly the file's size.
    """
    att = distinct_attempts(log)
    last = F.max_by(F.struct("bucket", "s3_key", "size_b", "bytes_sent", "success", "error"), "attempt")
    per_file = att.groupBy(*FILE_KEY).agg(
        last.alias("f"), F.count("*").cast("int").alias("attempts"), F.max("attempt").alias("last_attempt"))
    verified = F.col("f.success") & (F.col("f.bytes_sent") == F.col("f.size_b"))
    error = (F.when(verified, F.lit(None).cast("string"))
             .when(F.col("f.success"), F.lit(SIZE_MISMATCH))
             .otherwise(F.col("f.error")))
    return per_file.select(
        *FILE_KEY, F.col("f.bucket").alias("bucket"), F.col("f.s3_key").alias("s3_key"),
        F.col("f.size_b").alias("size_b"), "attempts", verified.alias("success"), error.alias("error"),
        F.col("f.success").alias("reported_success"), "last_attempt")


def upload_final_status(log: DataFrame) -> DataFrame:
    return final_status(log).select("upload_id", "local_path", "s3_key", "size_b", "attempts", "success", "error")


def resume_plan(log: DataFrame) -> DataFrame:
    """Files still to send after a stopped or partly failed run, with the next attempt number.

    Files whose final error says the local file is gone are left out: there
    is nothing to send.
    """
    st = final_status(log)
    todo = st.filter(~F.col("success") & ~F.coalesce(F.col("error") == FILE_NOT_FOUND, F.lit(False)))
    return todo.select("upload_id", "bucket", "local_path", "s3_key", (F.col("last_attempt") + 1).cast("int").alias("next_attempt"))


def run_report(log: DataFrame, examples: int = EXAMPLE_URIS) -> DataFrame:
    """One report row per upload run.

    Run facts (folder, bucket, access, dates, elapsed time) come from all its
    attempt rows; file facts from the final status of each file.  The example
    URIs are a top-n per run: the row-number filter lets Spark keep only the
    first n rows of each run in every task before the shuffle.
    """
    att = distinct_attempts(log)
    runs = att.groupBy("upload_id").agg(
        F.min("bucket").alias("bucket"), F.min("local_dir").alias("local_dir"), F.min("s3_dir").alias("s3_dir"),
        F.max(F.col("public").cast("int")).alias("public"),
        F.min("started_at").alias("first_start"), F.max("finished_at").alias("last_finish"))
    st = final_status(log).withColumn("uri", s3_uri(F.col("bucket"), F.col("s3_key")))
    files = st.groupBy("upload_id").agg(
        F.count("*").alias("n_files"),
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.struct(
            F.col("local_path").alias("local"), F.col("uri").alias("s3"), F.lit(False).alias("success"))))).alias("failed"))
    w = Window.partitionBy("upload_id").orderBy("uri")
    ex = (st.filter(F.col("success")).select("upload_id", "uri").withColumn("rn", F.row_number().over(w))
          .filter(F.col("rn") <= examples)
          .groupBy("upload_id").agg(F.array_sort(F.collect_list("uri")).alias("example_uri")))
    out = runs.join(files, "upload_id", "left").join(ex, "upload_id", "left")
    # A difference of wall-clock times as logged, independent of the session time zone.
    seconds = F.timestamp_diff("MICROSECOND", F.col("first_start"), F.col("last_finish")) / F.lit(1e6)
    return out.select(
        F.col("upload_id").alias("id"), "bucket", "local_dir", "s3_dir",
        F.when(F.col("public") == 1, F.lit("public")).otherwise(F.lit("private")).alias("access"),
        F.to_date("first_start").alias("upload_date"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("failed", F.array().cast("array<struct<local:string,s3:string,success:boolean>>")).alias("failed"),
        (F.coalesce(F.size("failed"), F.lit(0)) == 0).alias("completed"),
        seconds.cast("double").alias("time"),
        F.coalesce("example_uri", F.array().cast("array<string>")).alias("example_uri"),
    )


def reconcile(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Files the log calls uploaded, checked against the bucket listing by presence and size."""
    st = final_status(log).filter(F.col("reported_success"))
    objs = objects.dropDuplicates(["bucket", "key"]).select(
        "bucket", F.col("key").alias("s3_key"), F.col("size_b").alias("obj_size"))
    out = st.join(objs, ["bucket", "s3_key"], "left")
    listed = F.col("obj_size").isNotNull()
    size_ok = listed & (F.col("obj_size") == F.col("size_b"))
    return out.select(
        "upload_id", "local_path", "bucket", "s3_key", listed.alias("listed"), size_ok.alias("size_ok"),
        F.when(size_ok, F.lit("ok")).when(~listed, F.lit("missing")).otherwise(F.lit("size_mismatch")).alias("verdict"))
