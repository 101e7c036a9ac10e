"""Session defaults and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew
# splitting, and a bounded automatic broadcast.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "lakegrid", conf: dict | None = None) -> SparkSession:
    """Build or fetch a session with the library defaults.

    ``master`` is left to the cluster launcher when None.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` as the cluster sets it (or from a
    checkpoint folder already set on the context).  Only a local session
    without one gets a fresh local folder, set as its checkpoint folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return str(root).rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:  # a remote session has no local context to ask
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lakegrid-")
        context.setCheckpointDir(root)
    return str(root).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Meant for small tables used several times: later plans read the stored
    copy instead of recomputing everything that produced it, and a lost
    executor does not force that recomputation either.
    """
    spark = df.sparkSession
    try:
        context = spark.sparkContext
    except Exception:  # a remote session checkpoints into its configured folder
        return df.checkpoint(eager=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
