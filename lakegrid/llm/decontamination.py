"""Benchmark passages inside training documents, found by winnowing.

Each window of ``SPAN`` consecutive words chooses the smallest hash of the ``GRAM``-word
grams inside it, and a gram is a fingerprint where that choice changes, so about two
in seven positions leave a row.  Two equal windows choose the same gram, so every
shared span of ``SPAN`` words or more is met.  The fingerprints of documents and benchmark
items are joined, and each hit is extended word by word to both sides, as far as a
window with that gram can reach.  It counts if it spans a whole window.

Items shorter than a window are compared whole, by 128 bits of hash over all their words.

Only built-in expressions run here.  One more row for each document carries its word count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegrid.functions.sizing import BROADCAST_BYTE_LIMIT, broadcast_if_small

SPAN = 10
GRAM = 5
# A benchmark up to this size is broadcast: a window for each of its words takes some ten times the word's own bytes.
ITEM_BYTES = BROADCAST_BYTE_LIMIT // 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that part words, once A-Z are in lower case.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _padded_words(text: Column) -> Column:
    """The words of a text after one empty string and before another."""
    return F.split(F.concat(F.lit(" "), lower_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), BREAKS)


def _windows(texts: DataFrame, keys: list[str], span: int) -> DataFrame:
    """A row for each window of ``span`` words, and one at ``start`` 0 for the text itself.

    ``texts`` has ``keys`` and ``padded``.  ``print`` is the window's fingerprint, ``whole_a``
    and ``whole_b`` identify all its words; they mean nothing at ``start`` 0.
    """
    n_words = (F.size("padded") - 2).cast("long")
    at = (texts.select(*keys, "padded", n_words.alias("n_words"))
          .select(*keys, "padded", "n_words", F.explode(
              F.sequence(F.lit(0), F.greatest(F.size("padded") - 1 - span, F.lit(0)))).alias("start")))
    hashed = at.select(*keys, "n_words", "start",
                       *[F.xxhash64(F.get("padded", F.col("start") + j)).alias(f"w{j}") for j in range(span)])
    gram = min(GRAM, span)
    grams = [F.xxhash64(*[F.col(f"w{j + k}") for k in range(gram)]) for j in range(span - gram + 1)]
    words = [F.col(f"w{j}") for j in range(span)]
    return hashed.select(
        *keys, "n_words", "start", (F.least(*grams) if len(grams) > 1 else grams[0]).alias("print"),
        F.xxhash64(*words).alias("whole_a"), F.xxhash64(F.lit(span), *reversed(words)).alias("whole_b"))


def _fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """A row for each gram that some window of ``SPAN`` words chooses, and one at ``at`` 0 for the text itself.

    ``texts`` has ``keys`` and ``padded``.  ``print`` is the gram's hash, ``at`` its first word, ``near`` the words of
    all windows that hold it and ``lead`` how many of them come before it; they mean nothing at ``at`` 0.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("padded") - 1 - SPAN, F.lit(0)))
    hashed = texts.select(*keys, "padded", F.explode(starts).alias("start")).select(
        *keys, "padded", "start", *[F.xxhash64(F.get("padded", F.col("start") + j)).alias(f"w{j + 1}") for j in range(-1, SPAN)])
    grams = [f"g{j}" for j in range(SPAN - GRAM + 2)]  # that of the window before, then the window's own
    hashed = hashed.select(*keys, "padded", "start", *[
        F.xxhash64(*[F.col(f"w{j + k}") for k in range(GRAM)]).alias(g) for j, g in enumerate(grams)])

    # A window chooses its first smallest gram.  Texts' own rows get keys that meet nothing and spread; as these are not
    # deterministic for the optimizer, it doesn't copy all hashes into the filter.
    entry = F.col("start") == 0
    found = hashed.select(*keys, "padded", "start", *grams, F.least(*grams[:-1]).alias("earlier"),
                          F.when(entry, F.spark_partition_id().cast("long")).otherwise(F.least(*grams[1:])).alias("print"))
    changed = (F.col("start") <= 1) | (F.col("earlier") != F.col("print")) | (F.col("g0") == F.col("print"))
    place = F.coalesce(*[F.when(F.col(g) == F.col("print"), F.lit(j)) for j, g in enumerate(grams[1:])])
    picked = found.filter(changed).select(*keys, "padded", F.when(entry, 0).otherwise(F.col("start") + place).alias("at"), "print")
    first = F.greatest(F.col("at") - (SPAN - GRAM), F.lit(0))
    return picked.select(*keys, (F.size("padded") - 2).cast("long").alias("n_words"), "at", "print", (F.col("at") - first).alias("lead"),
                         F.when(F.col("at") > 0, F.slice("padded", first + 1, F.col("at") + SPAN - first)).alias("near"))


def _extended() -> tuple[Column, Column, Column]:
    """Whether the grams of a hit are equal, and how many words in a row are equal before and after them."""
    reach = SPAN - GRAM

    def equal(k):
        own, other = F.get("near", F.col("lead") + k), F.get("item_near", F.col("item_lead") + k)
        return F.coalesce((own == other) & (own != ""), F.lit(False))  # the ends of a text are empty strings

    words = F.transform(F.sequence(F.lit(-reach), F.lit(SPAN - 1)), equal)
    run = lambda flags: F.coalesce(F.nullif(F.array_position(flags, F.lit(False)), F.lit(0)) - 1, F.lit(reach)).cast("int")
    return (~F.array_contains(F.slice(words, reach + 1, GRAM), False), run(F.reverse(F.slice(words, 1, reach))),
            run(F.slice(words, SPAN + 1, reach)))


def _met_passages(texts: DataFrame, keys: list[str], items: DataFrame) -> DataFrame:
    """The passages of at least ``SPAN`` words that ``texts`` share with ``items``, and each text's row at ``start`` 0."""
    known = (_fingerprints(items, ["item_id"]).filter("at > 0")
             .groupBy("print", F.col("near").alias("item_near"), F.col("lead").alias("item_lead"))
             .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    entry, reach = F.col("at") == 0, SPAN - GRAM
    same, before, after = _extended()
    hits = _fingerprints(texts, keys).join(broadcast_if_small(known, ITEM_BYTES, bounded_by=items), "print", "left").filter(
        entry | (F.col("items").isNotNull() & same & (before + after >= reach)))
    return hits.select(
        *keys, "n_words", F.when(entry, 0).otherwise(F.col("at") - before).alias("start"), (before + GRAM + after).alias("span"),
        F.when(~entry, F.col("items")).alias("items"))


def _met_items(texts: DataFrame, keys: list[str], items: DataFrame, span: int) -> DataFrame:
    """Where ``items`` of ``span`` words occur whole in ``texts``."""
    known = (_windows(items, ["item_id"], span).filter("start > 0")
             .groupBy("print", "whole_a", "whole_b").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return _windows(texts, keys, span).filter("start > 0").join(
        broadcast_if_small(known, ITEM_BYTES, bounded_by=items), ["print", "whole_a", "whole_b"]).select(
        *keys, "n_words", "start", F.lit(span).alias("span"), "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark windows in every document.

    An item's windows are its runs of ``SPAN`` words, or the whole item if it is
    shorter; an item without words has none.  Returns one row per document:
    ``doc_id``, ``text_hash`` (of the raw text, to tell apart rows that share an
    identifier), ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``item_ids`` (items with an occurring window, sorted
    as strings) and ``contaminated``.  NULL texts have no words; a NULL item
    identifier reads as an empty string; repeated rows stay repeated.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                        _padded_words(docs[text_col]).alias("padded"))
    items = (benchmark.select(F.coalesce(benchmark[item_col].cast("string"), F.lit("")).alias("item_id"),
                              _padded_words(benchmark[item_text_col]).alias("padded"))
             .filter(F.size("padded") > 2))
    length = F.least(F.size("padded") - 2, F.lit(SPAN))
    spans = {SPAN} | {r.n for r in items.select(length.alias("n")).distinct().collect()}  # SPAN values at most
    keys = ["doc_id", "text_hash"]
    found = _met_passages(texts, keys, items.filter(length == SPAN))
    for span in sorted(spans - {SPAN}):
        found = found.unionByName(_met_items(texts, keys, items.filter(length == span), span))

    entry = F.col("start") == 0
    hit = F.when(~entry, F.struct("start", (F.col("start") + F.col("span")).alias("end")))
    per_doc = found.groupBy(*keys).agg(
        F.count(F.when(entry, 1)).alias("copies"), F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(hit)).alias("hits"), F.collect_set("items").alias("item_sets"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda s, h: F.struct(F.greatest(s["end"], h["end"]).alias("end"),
                              (s["words"] + F.greatest(h["end"] - F.greatest(s["end"], h["start"]), F.lit(0)))
                              .alias("words")),
        lambda s: s["words"])
    return (per_doc
            .select(*keys, "copies", "n_words", covered.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("item_sets"))).alias("item_ids"))
            .select(*keys, "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents in which no window of the benchmark occurs, with the input's columns."""
    bad = (find_contamination(docs, benchmark, id_col, text_col).filter("contaminated")
           .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct())
    same = docs[id_col].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_col]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")
