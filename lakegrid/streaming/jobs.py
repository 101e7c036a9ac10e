"""The lake's incremental jobs: quality report, catalog assets and upload report.

Each job takes the table folder and an optional state folder.  Passing the
same state folder again resumes after a stop; the returned DataFrame is the
stored result over everything processed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegrid.operators import catalog as C
from lakegrid.operators import convert as V
from lakegrid.operators import raster as R
from lakegrid.operators import uploads as U
from lakegrid.plans.raster import report_for_files
from lakegrid.sources.tables import read_table, stream_table
from lakegrid.streaming.incremental import (BATCH_COL, latest_per_key, read_result, run_available, state_folders,
                                            write_batch)

QAQC_SCHEMA = ("file string, name string, dtype string, mean double, min double, max double, variance double, "
               "stdev double, cv double, valid_count bigint, nodata_count bigint, nan_count bigint, "
               "percent_valid double, q1 double, median double, q3 double, path string, band int")
ASSET_COLUMNS = ("bucket", "item", "asset_key", "href", "media_type", "size")
ASSET_SCHEMA = "bucket string, item string, asset_key string, href string, media_type string, size bigint"
ASSET_KEY = ("bucket", "item", "asset_key")
ATTEMPT_SCHEMA = ("upload_id bigint, bucket string, local_dir string, s3_dir string, public boolean, "
                  "local_path string, s3_key string, size_b bigint, attempt int, started_at timestamp_ntz, "
                  "finished_at timestamp_ntz, bytes_sent bigint, success boolean, error string, logged_at timestamp_ntz")
REPORT_SCHEMA = "id bigint, n_files bigint, completed boolean, failed_count bigint, time double"
LISTING_SCHEMA = "path string, size_b bigint, modified_at timestamp_ntz"
OUTCOME_SCHEMA = "src string, dst string, outcome string, success boolean"


def incremental_qaqc(spark: SparkSession, root: str, state_dir: str | None = None, interval: str | None = None):
    """Quality report rows appended for newly listed raster files only.

    Paths already in the stored report are skipped, so a file listed again,
    or a batch replayed after a stop, adds no row twice.  With ``interval``
    the stream keeps running and its ``StreamingQuery`` is returned; the
    stored report is then read with :func:`stored_qaqc`.
    """
    result, ckpt = state_folders(spark, state_dir, "incremental-qaqc")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = R.select_candidates(batch.select("path")).distinct()
        done = read_result(spark, result, QAQC_SCHEMA).filter(F.col(BATCH_COL) != batch_id).select("path").distinct()
        new = files.join(done, "path", "left_anti")
        write_batch(report_for_files(spark, root, new), result, batch_id)

    running = run_available(stream_table(spark, root, "lake_files"), handle, ckpt, interval)
    return running if running is not None else read_result(spark, result, QAQC_SCHEMA).drop(BATCH_COL)


def stored_qaqc(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quality report stored under a state folder of :func:`incremental_qaqc`."""
    result, _ = state_folders(spark, state_dir, "incremental-qaqc")
    return read_result(spark, result, QAQC_SCHEMA).drop(BATCH_COL)


def catalog_asset_upsert_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                                interval: str | None = None):
    """Catalog asset table kept current from the object listing read as a stream, upserted by asset key.

    With ``interval`` the stream keeps running and its ``StreamingQuery`` is
    returned; the current table is then read with :func:`stored_assets`.
    """
    result, ckpt = state_folders(spark, state_dir, "asset-upsert")
    parquet = C.parquet_info(read_table(spark, root, "parquet_footers"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        assets = C.catalog_assets(batch, parquet).select(*ASSET_COLUMNS).dropDuplicates(list(ASSET_KEY))
        write_batch(assets, result, batch_id)

    running = run_available(stream_table(spark, root, "lake_objects"), handle, ckpt, interval)
    return running if running is not None else latest_per_key(read_result(spark, result, ASSET_SCHEMA), ASSET_KEY)


def stored_assets(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current asset table under a state folder of :func:`catalog_asset_upsert_stream`."""
    result, _ = state_folders(spark, state_dir, "asset-upsert")
    return latest_per_key(read_result(spark, result, ASSET_SCHEMA), ASSET_KEY)


def upload_log_stream_report(spark: SparkSession, root: str, state_dir: str | None = None,
                             interval: str | None = None):
    """Upload run report kept current from the upload log read as a stream.

    Every arriving attempt is stored once (rows shipped twice are dropped
    against what is stored); late rows are never dropped.  After each batch
    the report rows of the runs it touched are recomputed from the stored
    attempts and upserted.  With ``interval`` the stream keeps running and
    its ``StreamingQuery`` is returned; read the report with
    :func:`stored_upload_report`.
    """
    base_result, ckpt = state_folders(spark, state_dir, "upload-report")
    attempts_dir, report_dir = base_result + "/attempts", base_result + "/report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = read_result(spark, attempts_dir, ATTEMPT_SCHEMA).filter(F.col(BATCH_COL) != batch_id)
        new = U.distinct_attempts(batch).join(stored.select(*U.ATTEMPT_KEY), list(U.ATTEMPT_KEY), "left_anti")
        write_batch(new, attempts_dir, batch_id)
        touched = new.select("upload_id").distinct()
        log = read_result(spark, attempts_dir, ATTEMPT_SCHEMA).drop(BATCH_COL).join(touched, "upload_id", "left_semi")
        rep = U.run_report(log).select("id", "n_files", "completed", F.size("failed").cast("long").alias("failed_count"),
                                       "time")
        write_batch(rep, report_dir, batch_id)

    running = run_available(stream_table(spark, root, "upload_log"), handle, ckpt, interval)
    return running if running is not None else latest_per_key(read_result(spark, report_dir, REPORT_SCHEMA), ("id",))


def stored_upload_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current upload report under a state folder of :func:`upload_log_stream_report`."""
    base_result, _ = state_folders(spark, state_dir, "upload-report")
    return latest_per_key(read_result(spark, base_result + "/report", REPORT_SCHEMA), ("id",))


def incremental_cog_conversion(spark: SparkSession, root: str, state_dir: str | None = None, tile: int = 256,
                               compression: str = "deflate", interval: str | None = None):
    """Convert rasters to COG as they are listed; a restart never converts a file twice.

    Every batch stores the listing rows it saw, plans the sources not yet
    decided against everything listed so far (targets this job wrote do not
    count as existing files), writes the converted ones aside and renames
    them into place, then stores their outcome rows.  A collision with a
    source decided in an earlier batch marks only the newer source.  With
    ``interval`` the stream keeps running and its ``StreamingQuery`` is
    returned; read the outcomes with :func:`stored_cog_outcomes`.
    """
    from lakegrid.plans.conversion import settle_outcomes, under_root
    from lakegrid.sinks.cog import write_cogs

    result, ckpt = state_folders(spark, state_dir, "incremental-cog")
    base = result.rsplit("/", 1)[0]
    listing_dir, out_root = base + "/listing", base + "/targets"
    bands, tiles = read_table(spark, root, "raster_bands"), read_table(spark, root, "raster_tiles")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("path", "size_b", "modified_at"), listing_dir, batch_id)
        done = read_result(spark, result, OUTCOME_SCHEMA).filter(F.col(BATCH_COL) != batch_id)
        own = done.filter(F.col("outcome") == "converted").select(F.col("dst").alias("path"))
        seen = read_result(spark, listing_dir, LISTING_SCHEMA).select("path").distinct().join(own, "path", "left_anti")
        plan = V.raster_plan(seen, bands).join(done.select("src"), "src", "left_anti")
        targets = plan.filter(F.col("outcome") == "converted").select("src", under_root(out_root, F.col("dst")).alias("dst"))
        written = write_cogs(tiles, bands, targets, tile=tile, compression=compression)
        write_batch(settle_outcomes(plan, written), result, batch_id)

    running = run_available(stream_table(spark, root, "lake_files"), handle, ckpt, interval)
    return running if running is not None else read_result(spark, result, OUTCOME_SCHEMA).drop(BATCH_COL)


def stored_cog_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The outcome rows under a state folder of :func:`incremental_cog_conversion`."""
    result, _ = state_folders(spark, state_dir, "incremental-cog")
    return read_result(spark, result, OUTCOME_SCHEMA).drop(BATCH_COL)
