"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from lakegrid.llm.spelling import count_words, group_variants, near_words, word_runs

LETTERS = "abz\u00e9"


def edits(word):
    """Every string one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in LETTERS} | {a + b[1:] for a, b in cuts if b}
            | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}) - {word}


def expected(counts):
    near = {w: edits(w) & counts.keys() for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def made_up_words(rnd, n):
    """Invented words over few letters, with edits of edits, so that many are near each other."""
    words = {"".join(rnd.choices(LETTERS, k=rnd.randrange(7, 12))) for _ in range(n)}
    for _ in range(2):
        words |= {rnd.choice(sorted(edits(w))) for w in sorted(words)}
    return {w for w in words if len(w) >= 7} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "bababab"}


def test_all_pairs_are_found(spark):
    words = made_up_words(random.Random(1), 700)
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(got) == len(set(got))
    assert {(r.a, r.b) for r in got} == {(w, x) for w in words for x in edits(w) & words if w < x}


def test_forms_roots_and_ties(spark):
    rnd = random.Random(2)
    counts = {w: rnd.choice([2, 3, 20, 21, 200, 200, 2000, 20_000, 10 ** 7]) for w in made_up_words(rnd, 400)}
    chain = ["bbbbbbb", "bbbbbbba", "bbbbbbbaa", "bbbbbbbaaa", "bbbbbbbaaaa", "bbbbbbbaaaaa"]
    counts |= {w: 2 * 10 ** i for i, w in enumerate(chain)}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "short words", "Elephant ELEPHANT elephant\u00c9 elephant\u00c9", "\u0130nfinite elephant1infinite", "x" * 100_000 + " " + "x" * 100_000]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    words = docs.select(word_runs(docs["text"]).alias("words")).selectExpr("explode(words) word")
    assert {tuple(r) for r in count_words(words).collect()} == {
        ("elephant", 3), ("elephant\u00c9", 2), ("x" * 100_000, 2)}
    assert group_variants(count_words(words.limit(0))).count() == 0
