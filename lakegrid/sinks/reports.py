"""Report writer: CSV with a header or Parquet, replacing any earlier report."""

from __future__ import annotations

from pyspark.sql import DataFrame

REPORT_FORMATS = ("csv", "parquet")


def parse_format(name: str) -> str:
    """Normalise a report format name: trimmed, any case; only csv or parquet."""
    fmt = (name or "").strip().lower()
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"unsupported report format {name!r}; use csv or parquet")
    return fmt


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write ``df`` to ``path`` in the given format, overwriting an old report.

    Spark writes the part files aside and commits them at the end of the job,
    so a failed or retried task never leaves a half report behind.
    """
    fmt = parse_format(fmt)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
