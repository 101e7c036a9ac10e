"""Publishing local files to a bucket: key plans, previews and a distributed copy.

The copy runs inside ``mapInArrow``: each task copies its share of the plan
through ``pyarrow.fs`` (any URI it understands: local paths, ``file://``,
``s3://`` where the cluster has credentials), retries each file, verifies
the copied size and returns one outcome row per file.  Nothing else about a
bucket, such as its access policy, is changed.
"""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegrid.functions.paths import base_name
from lakegrid.operators.manifest import flag_collisions
from lakegrid.operators.sample import preview

DEFAULT_TRIES = 3
PREVIEW_SOURCES = 5

COPY_SCHEMA = "src string, dst string, success boolean, attempts int, bytes long, error string, seconds double"


def plan_keys(files: DataFrame, local_root: str, bucket: str, prefix: str, name_fn=None,
              preview_n: int = PREVIEW_SOURCES) -> DataFrame:
    """Bucket URI of every file under ``local_root``, with collisions and a preview flagged.

    ``name_fn`` maps the path column to the object name (default: the base
    name); the key is ``<prefix>/<name>``.
    """
    src = files.select(F.col("path").alias("src")).filter(F.col("src").startswith(local_root)).distinct()
    name: Column = name_fn(F.col("src")) if name_fn is not None else base_name(F.col("src"))
    pre = prefix.strip("/")
    key = F.concat(F.lit(f"{pre}/"), name) if pre else name
    plan = src.withColumn("dst", F.concat(F.lit(f"s3://{bucket}/"), key))
    plan = flag_collisions(plan, "dst")
    return preview(plan, "src", preview_n).select("src", "dst", "collision", "in_preview")


def _filesystem(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def _copy_one(src: str, dst: str, tries: int):
    from pyarrow import fs as pafs
    start = time.monotonic()
    last_error = None
    for attempt in range(1, tries + 1):
        try:
            sfs, spath = _filesystem(src) if "://" in src else (pafs.LocalFileSystem(), src)
            info = sfs.get_file_info(spath)
            if info.type != pafs.FileType.File:
                return (src, dst, False, attempt, 0, "file not found", time.monotonic() - start)
            dfs, dpath = _filesystem(dst) if "://" in dst else (pafs.LocalFileSystem(), dst)
            parent = dpath.rsplit("/", 1)[0]
            if parent:
                dfs.create_dir(parent, recursive=True)
            aside = f"{dpath}.part-{attempt}"
            pafs.copy_files(spath, aside, source_filesystem=sfs, destination_filesystem=dfs)
            size = dfs.get_file_info(aside).size
            if size != info.size:
                dfs.delete_file(aside)
                raise IOError(f"size mismatch: sent {size} of {info.size} bytes")
            dfs.move(aside, dpath)
            return (src, dst, True, attempt, size, None, time.monotonic() - start)
        except Exception as exc:  # each failure becomes an outcome row, never a failed task
            last_error = f"{type(exc).__name__}: {exc}"
    return (src, dst, False, tries, 0, last_error, time.monotonic() - start)


def copy_files(plan: DataFrame, tries: int = DEFAULT_TRIES, partitions: int | None = None) -> DataFrame:
    """Copy ``src`` to ``dst`` for every plan row, with retries; one outcome row per file.

    The plan is spread over ``partitions`` tasks (default: the session's
    shuffle partitions) so that the copy runs in parallel across executors.
    A rerun task copies again onto the same target, which is idempotent.
    """
    n = partitions or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = plan.sparkSession.createDataFrame([], COPY_SCHEMA).schema

    def run(batches):
        for batch in batches:
            rows = [_copy_one(s, d, tries) for s, d in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist())]
            cols = list(zip(*rows)) if rows else [[] for _ in range(7)]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(cols, (
                pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.int64(), pa.string(), pa.float64()))],
                names=[f.name for f in schema.fields])

    return plan.select("src", "dst").repartition(n, "src").mapInArrow(run, schema)
