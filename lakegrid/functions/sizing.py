"""Broadcast only what is proven small.

A join side is broadcast on purpose only when the optimizer's size estimate
for it is within a limit.  For scans the estimate is the size of the files
read (scaled by the columns kept), and operators above a scan never estimate
below what they could produce, so the estimate is an upper bound and the
check runs no job.  Above the limit the join stays a shuffle join; adaptive
execution can still turn it into a broadcast join from the sizes it measures
at run time (``spark.sql.adaptive.autoBroadcastJoinThreshold``), and splits
skewed partitions of the shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated side, in bytes, that is ever broadcast on purpose.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None in a remote session, which cannot tell."""
    plan = getattr(df, "_jdf", None)
    return None if plan is None else int(str(plan.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT, bounded_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``limit`` bytes, else ``df`` unchanged.

    ``bounded_by`` names a table that has at least one row, at least as wide,
    for every row of ``df`` (a per-band summary is bounded by the band
    headers); its estimate then stands in for the estimate of ``df``, whose
    own estimate through an aggregation is only the size of its input.
    """
    size = estimated_bytes(bounded_by if bounded_by is not None else df)
    return F.broadcast(df) if size is not None and size <= limit else df
