"""Incremental jobs: a stream of new rows, a micro-batch function, a stored result.

Each job reads a lake table as a stream and hands every micro-batch to a
plain batch function (``foreachBatch``).  The function appends its rows to
the result folder under ``batch=<id>``, replacing that one folder: Spark
replays a micro-batch that did not commit with the same id and the same
input, so a restart rewrites the same folder and never duplicates rows.
The checkpoint records which input files were consumed, so a restart
resumes where the last committed batch ended.

Upserts are stored the same way, as a log of batches; the current table
keeps, for each key, the row of the highest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegrid.session import scratch_dir

BATCH_COL = "batch"


def state_folders(spark: SparkSession, state_dir: str | None, purpose: str) -> tuple[str, str]:
    """(result folder, checkpoint folder) of an incremental job; fresh ones when no state folder is given."""
    base = (state_dir or scratch_dir(spark, purpose)).rstrip("/")
    return f"{base}/result", f"{base}/_checkpoint"


def write_batch(df: DataFrame, result_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{result_dir}/{BATCH_COL}={batch_id}")


def run_available(stream: DataFrame, handle, checkpoint_dir: str, interval: str | None = None):
    """Process everything the stream holds now, in micro-batches, then stop.

    With ``interval`` (such as ``"5 minutes"``) the stream keeps running,
    starting a micro-batch at that interval, and the running
    ``StreamingQuery`` is returned instead.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if interval:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def has_rows(spark: SparkSession, result_dir: str) -> bool:
    """Whether any batch is stored.  Only a missing folder or one without data files counts as none; faults are raised."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    try:
        return not files.load(result_dir).select("path").isEmpty()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_result(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """All stored rows (with their batch number), or an empty table of ``schema``."""
    if has_rows(spark, result_dir):
        return spark.read.parquet(result_dir)
    return spark.createDataFrame([], schema + f", {BATCH_COL} int")


def latest_per_key(stored: DataFrame, keys) -> DataFrame:
    """The row of the highest batch for every key of an upsert log."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return stored.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", BATCH_COL)
