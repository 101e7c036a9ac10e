"""Seeded samples of an exact size, and previews.

A sample of k of n rows takes the k rows with the smallest seeded hash of
their key (ties broken by the key).  No task ever sorts all n rows: a
histogram of the hash's top bits (a bounded 65,536 buckets) locates the
boundary bucket, and only the rows of that one bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegrid.functions.sizing import broadcast_if_small

HASH_BUCKET_SHIFT = 48  # top 16 bits of the 64-bit hash: 65,536 buckets


def sample_size(n: int, pct: float) -> int:
    """ceil(pct / 100 * n) in integers, with pct clamped to 0..100."""
    milli = int(round(max(0.0, min(100.0, float(pct))) * 1000))
    return (milli * n + 100_000 - 1) // 100_000


def sample_rows(df: DataFrame, key: str, pct: float, seed: int = 0) -> DataFrame:
    """Exactly ceil(pct% of the distinct keys) rows of ``df`` by ``key``, drawn by a seeded hash.

    ``df`` must hold one row per key.  The same seed gives the same rows.
    """
    n = df.count()
    k = sample_size(n, pct)
    if k >= n:
        return df
    if k == 0:
        return df.limit(0)
    h = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    h = h.withColumn("_b", F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT))
    hist = h.groupBy("_b").agg(F.count("*").alias("_c"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_c").over(w)).withColumn("_before", F.col("_upto") - F.col("_c"))
    # Buckets entirely inside the sample, and the one bucket the k-th row falls in.
    inside = broadcast_if_small(hist.filter(F.col("_upto") <= k).select("_b"))
    edge = broadcast_if_small(hist.filter((F.col("_before") < k) & (F.col("_upto") > k)).select(
        "_b", (F.lit(k) - F.col("_before")).alias("_need")))
    whole = h.join(inside, "_b", "left_semi")
    wr = Window.partitionBy("_b").orderBy("_h", key)
    part = (h.join(edge, "_b").withColumn("_r", F.row_number().over(wr))
            .filter(F.col("_r") <= F.col("_need")).drop("_r", "_need"))
    return whole.unionByName(part).drop("_h", "_b")


def preview(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Flags the first ``n`` rows in ascending ``order_col`` order (a top-n, bounded by n)."""
    first = broadcast_if_small(df.select(order_col).orderBy(order_col).limit(n))
    return df.join(first.withColumn("in_preview", F.lit(True)), order_col, "left").withColumn(
        "in_preview", F.coalesce(F.col("in_preview"), F.lit(False)))
