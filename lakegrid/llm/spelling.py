"""Spelling variants: words of a corpus that differ by one character.

Pairs are found through pivotal bigrams.  A word's prefix is its three rarest
bigrams, with all others as frequent as the third, and its two pivots are the
disjoint bigrams of the prefix that are the rarest together.  One edit spoils
at most one of two disjoint bigrams, so of two near words, the one whose prefix
ends with the rarer bigram has a pivot that stands in the prefix of the other.

Bigrams alone are met by too many words.  A pivot that outlives the edit also
tells where the edit is: on one side of it the words are equal, which fixes the
pivot's position, and on the other side all of one half is equal.  The index
is therefore keyed by the position, the equal side and the equal half, at least
half of the word in all.  What meets there is verified by edit distance.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.decontamination import lower_ascii
from lakegrid.session import cut_lineage

LEAST_CHARS = 7
LEAST_COUNT = 2
# A word is a variant of a near word that is so many times as frequent.
TIMES = 10
RUN = r"[^a-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """The runs of at least ``LEAST_CHARS`` letters of a text, with A-Z in lower case."""
    return F.filter(F.split(F.coalesce(lower_ascii(text), F.lit("")), RUN), lambda w: F.char_length(w) >= LEAST_CHARS)


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of ``LEAST_CHARS`` characters and ``LEAST_COUNT`` rows at least."""
    return (words.filter(F.char_length("word") >= LEAST_CHARS).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def choose_grams(word: str, rank: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """The rank that ends the word's prefix, the positions of the prefix and those of the two pivots."""
    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    # Least sum of two ranks at least two positions apart: for each second pivot, the best first one so far.
    best, first, waiting = (float("inf"), 0, 0), (float("inf"), 0), []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            first = min(first, (ranks[waiting[0]], waiting.pop(0)))
        best = min(best, (first[0] + ranks[i], first[1], i))
        waiting.append(i)
    return last, prefix, [best[1], best[2]]


def pivotal_grams(words: DataFrame) -> DataFrame:
    """Each ``word`` with the end of its prefix (``last``), its ``prefix`` and its ``pivots`` (positions from 0)."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2)))
    common = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram")
    # Two letters each, of the 90 that words consist of.
    shared = words.sparkSession.sparkContext.broadcast({r.gram: i for i, r in enumerate(common.collect())})

    @F.pandas_udf("last int, prefix array<int>, pivots array<int>")
    def choose(word: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([choose_grams(w, shared.value) for w in word], columns=["last", "prefix", "pivots"])

    return words.select("word", choose("word").alias("grams")).select("word", "grams.*")


def _keys(at: Column, lengths: list[Column]) -> Column:
    """Index keys of a word for its bigram at position ``at``.

    One side of the bigram, with the bigram itself, is equal in both words.  The other side is cut in
    the middle and one half is equal.  ``lengths`` are the lengths that this side may have in the
    word that is looked for, as a difference from the length here.
    """
    word, size = F.col("word"), F.char_length("word")
    part = lambda start, n: F.substring(word, start + 1, n)
    keys = []
    for side, start, n, equal in (("right", at + 2, size - at - 2, part(F.lit(0), at + 2)),
                                  ("left", F.lit(0), at, part(at, size - at))):
        for other in (n + d for d in lengths):
            half = F.floor(other / 2).cast("int")
            for name, begin, chars in (("start", start, half), ("end", start + n - (other - half), other - half)):
                fits = (other >= 0) & (chars <= n)
                keys.append(F.when(fits, F.xxhash64(F.lit(side), F.lit(name), other, equal, part(begin, chars))))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct values in ``word``, of at least four characters each.
    """
    grams = cut_lineage(pivotal_grams(words))
    entry = lambda positions, lengths: grams.select("word", "last", F.explode(positions).alias("at")).select(
        "word", "last", F.explode(F.array_compact(_keys(F.col("at"), [F.lit(d) for d in lengths]))).alias("key"))
    looking, listed = entry("pivots", (-1, 0, 1)).alias("p"), entry("prefix", (0,)).alias("q")
    met = looking.join(listed, (F.col("p.key") == F.col("q.key")) & (F.col("p.last") <= F.col("q.last"))
                       & (F.col("p.word") != F.col("q.word"))
                       & (F.levenshtein("p.word", "q.word", 1) == 1))
    return met.select(F.least("p.word", "q.word").alias("a"), F.greatest("p.word", "q.word").alias("b")).distinct()


def group_variants(counts: DataFrame) -> DataFrame:
    """Every word with the more frequent spelling it is a variant of.

    ``counts`` has ``word`` and ``n``, as :func:`count_words` returns them.  Returns ``word``, ``form`` (its
    near word with the largest ``n``, the first in code-point order among equals, if that is ``TIMES`` its own;
    else NULL), ``root`` (the last word when forms are followed from this one), ``n``, ``n_near`` (near words)
    and ``form_n``.  An empty table gives an empty result.
    """
    counts = cut_lineage(counts)
    pairs = near_words(counts.select("word"))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    near = both.join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other"))).alias("top"))
    is_form = -F.col("top.less") >= TIMES * F.col("n")
    found = cut_lineage(counts.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("top.less")).alias("form_n")))

    # Counts grow TIMES times with each step, so a way has few steps, and each round doubles what is followed.
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    most, followed = found.agg(F.max("n")).first()[0] or 0, 1
    while LEAST_COUNT * TIMES ** (followed + 1) <= most:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        followed *= 2
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
