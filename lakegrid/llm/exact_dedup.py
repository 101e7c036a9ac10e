"""Exact duplicates by sorting the contents.

Texts are compared after every run of ASCII white space has become one space.
Sampled splitters divide all rows into ranges by content and, for equal
contents, by identifier, so a text that holds a third of all rows spreads over
a third of the ranges.  Each range is sorted (Spark's external sort, which
spills) and neighbours are compared in full, so equal texts form one run.  A
text that no splitter divides is one run; the runs of a divided text, at most
one a range, are summed up and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegrid.session import scratch_dir

# Characters of a text that a splitter may hold, so that all splitters stay small.
SPLITTER_CHARS = 32
# Ranges for each shuffle partition, so that partitions even out, and their greatest number.
RANGES_PER_PARTITION = 4
MOST_RANGES = 1 << 16
# Rows sampled for each range.
SAMPLED_PER_RANGE = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _content_key(content: Column) -> Column:
    """What orders the contents: their first characters, then their digest."""
    return F.concat(F.left(content, F.lit(SPLITTER_CHARS)), F.sha2(content, 256))


def _row_key(content_key: Column, ident: Column) -> Column:
    """What orders the rows: the content key, then sixteen digits from the identifier."""
    return F.concat(content_key, F.lower(F.lpad(F.hex(F.xxhash64(ident)), 16, "0")))


def sample_splitters(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Row keys that divide the rows into ranges of about equal numbers, in order."""
    ranges = min(MOST_RANGES, RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, ranges * SAMPLED_PER_RANGE / max(1, docs.count()))
    keys = docs.sample(share, seed=0).select(_row_key(_content_key(normalised(F.col(text_col))), F.col(id_col)).alias("key"))
    ordered = [r.key for r in keys.orderBy("key").collect()]  # about SAMPLED_PER_RANGE a range
    return sorted({ordered[len(ordered) * k // ranges] for k in range(1, ranges)}) if ordered else []


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many splitters are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    listed = F.split(F.lit("\n".join(splitters)), "\n")  # normalised texts have no line breaks
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(key >= F.get(listed, at + step - 1), at + step).otherwise(at))


def equal_runs(docs: DataFrame, id_col: str, text_col: str, carried: list[str]) -> DataFrame:
    """Every row with its run of equal texts inside its range.

    Returns ``row`` (a struct of the carried columns), ``ident``, ``text_sha256``, ``part`` (the range),
    ``divided`` (whether the text may have runs in other ranges), ``place`` in the run, ``run_first`` and ``run_rows``.
    """
    splitters = sample_splitters(docs, id_col, text_col)
    keyed = docs.select(F.struct(*[docs[c] for c in carried]).alias("row"), docs[id_col].alias("ident"), docs[text_col].alias("text")).select(
        "*", _content_key(normalised(F.col("text"))).alias("key"))
    # Sixteen hexadecimal digits follow the content key: they come after nothing and before "g".
    least, most = _range_of(F.col("key"), splitters), _range_of(F.concat("key", F.lit("g")), splitters)
    ranged = (keyed.select("row", "ident", "text", F.right("key", F.lit(64)).alias("text_sha256"), (least != most).alias("divided"),
                           _range_of(_row_key(F.col("key"), F.col("ident")), splitters).alias("part"))
              .repartition("part").withColumn("content", normalised(F.col("text"))))
    run = Window.partitionBy("part", "text_sha256", "content").orderBy(F.col("ident").asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ranged.select("row", "ident", "text_sha256", "part", "divided", F.row_number().over(run).alias("place"),
                         F.first("ident").over(whole).alias("run_first"), F.count("*").over(whole).alias("run_rows"))


def _merged(runs: DataFrame) -> DataFrame:
    """Store the rows of :func:`equal_runs` and give each its whole group: keep_id, group_size and kept."""
    folder = scratch_dir(runs.sparkSession, "equal-texts")
    runs.write.parquet(folder)
    stored = runs.sparkSession.read.schema(runs.schema).parquet(folder)
    # One row of each run stands for it; of the runs that have the smallest identifier, the first range's has the row that stays.
    heads = stored.filter("divided and place = 1").groupBy("text_sha256").agg(
        F.sum("run_rows").alias("all_rows"), F.min("run_first").alias("all_first"),
        F.min_by("part", F.struct(F.col("run_first").isNull(), "run_first", "part")).alias("first_part"))
    # A splitter lies in each divided text, so there are fewer of them than MOST_RANGES.
    return (stored.join(F.broadcast(heads), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("all_rows").isNull(), F.col("run_first")).otherwise(F.col("all_first")))
            .withColumn("group_size", F.coalesce("all_rows", "run_rows"))
            .withColumn("kept", (F.col("place") == 1) & (F.col("part") == F.coalesce("first_part", "part"))))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Every input row as ``row`` with its group of equal texts.

    Returns ``row`` (a struct of the ``carried`` input columns, by default all,
    so no input name can clash with a result), ``keep_id`` (smallest identifier
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    Exactly one row of each group is kept: one with the smallest identifier;
    which one is arbitrary if that identifier occurs twice.  A NULL identifier
    counts as larger than any other, NULL texts equal empty ones, repeated rows
    are copies of each other, and an empty table gives an empty result.
    """
    runs = equal_runs(docs, id_col, text_col, docs.columns if carried is None else carried)
    return _merged(runs).select("row", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the input's columns."""
    runs = equal_runs(docs, id_col, text_col, docs.columns)
    return _merged(runs.filter("place = 1")).filter("kept").select("row.*")
