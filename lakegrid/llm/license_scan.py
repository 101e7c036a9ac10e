"""License notices inside documents, found by MinHash bands over text windows.

Notices are grouped by length, from their number of word shingles.  For each
group, overlapping windows of one and a half times its largest notice cover
every text, so any run as long as a notice lies whole in some window.  A window
and a notice share a band if their smallest shingle hashes agree; each group
has so many bands that a window holding ``LEAST_CONTAINMENT`` of a notice is
missed with a chance of at most ``MISS_CHANCE``.  The shingles of a retrieved
window are then compared with the notice's exactly.  A notice shorter than a
shingle is one shingle of its own width and found by that alone.

Related licenses share most of their words.  Where notices of several fit the
same words, the one with the most shingles found less those missing names them.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.license_notices import NOTICES

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
MISS_CHANCE = 1e-4
WORD = re.compile(r"\w+")
# Texts are searched together up to this many characters; a longer text is a block of its own.
BLOCK_CHARS = 1 << 20
END_BITS = 0xFFF


def shingle_hashes(words: list[str], width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words; comparable within one process only."""
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = max(0, len(h) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = (total ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def bands_needed(step: int) -> int:
    """Bands of one hash for notices of over ``step`` and up to twice ``step`` shingles; 1 for a single shingle."""
    if not step:
        return 1
    shared = LEAST_CONTAINMENT * (step + 1)
    jaccard = shared / (3 * step + (step + 1) - shared)
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - jaccard))


class Notices:
    """The notices' shingles, and their smallest hashes by group and band."""

    def __init__(self, notices):
        self.names = [name for name, _ in notices]
        self.shingles, self.places, self.widths, groups = [], [], [], {}
        for i, (name, text) in enumerate(notices):
            words = WORD.findall(text.lower())
            if not words:
                raise ValueError(f"the notice for {name} has no words")
            self.widths.append(min(SHINGLE_WORDS, len(words)))
            hashes = shingle_hashes(words, self.widths[-1])
            shingles, first, times = np.unique(hashes, return_index=True, return_counts=True)
            self.shingles.append(shingles)
            self.places.append(np.where(times == 1, first, -1))
            # Windows advance by ``step`` shingles and are three steps long; step 0 stands for single shingles.
            step = 1 << (len(shingles) - 1).bit_length() >> 1 if len(shingles) > 1 else 0
            if len(words) >= SHINGLE_WORDS:
                groups.setdefault(step, []).append(i)
        most = max(map(bands_needed, groups), default=0)
        self.factors = np.random.default_rng(1).integers(0, 1 << 63, most, np.uint64) * np.uint64(2) + np.uint64(1)
        self.groups = []
        for step, members in sorted(groups.items()):
            lows = np.array([[(self.shingles[i] * f).min() for i in members] for f in self.factors[:bands_needed(step)]])
            # Whether any notice's smallest hash ends in these bits: rules out nearly all windows by one look-up.
            ends = np.zeros((len(lows), END_BITS + 1), bool)
            ends[np.arange(len(lows))[:, None], lows & np.uint64(END_BITS)] = True
            self.groups.append((step, np.array(members), lows, ends))
        self.short = {w: {int(self.shingles[i][0]): i for i, own in enumerate(self.widths) if own == w}
                      for w in set(self.widths) - {SHINGLE_WORDS}}

    def windows(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, first shingle, end) of every window that shares a band with a notice."""
        found = set()
        widest = max([1, *(step for step, *_ in self.groups)])
        padded = np.full(-(-len(hashes) // widest) * widest, hashes[-1], np.uint64)
        padded[:len(hashes)] = hashes
        for band, factor in enumerate(self.factors):
            low, width = padded * factor, 1
            for step, members, lows, ends in self.groups:
                while width < step:
                    low, width = np.minimum(low[::2], low[1::2]), 2 * width
                if band >= len(lows):
                    continue
                least = low
                if step:
                    least = low.copy()
                    np.minimum(least[:-1], low[1:], out=least[:-1])
                    np.minimum(least[:-2], low[2:], out=least[:-2])
                at = np.flatnonzero(ends[band][least & np.uint64(END_BITS)])
                hit, member = np.nonzero(least[at][:, None] == lows[band])
                found |= {(i, a, min(len(hashes), a + max(1, 3 * step)))
                          for i, a in zip(members[member].tolist(), (at[hit] * width).tolist(), strict=True) if a < len(hashes)}
        return found

    def search(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(name, start, end) of the notices in each text, in code points and in order."""
        words = [WORD.findall(t.lower()) for t in texts]
        ends = np.cumsum([len(w) for w in words])
        joined = [w for own in words for w in own]
        hashes = shingle_hashes(joined)
        finds: list[dict] = [{} for _ in texts]
        for width, known in self.short.items():
            own = shingle_hashes(joined, width)
            for at in np.flatnonzero(np.isin(own, np.array(list(known), np.uint64))).tolist():
                t = int(np.searchsorted(ends, at, "right"))
                if at + width <= ends[t]:
                    i, start = known[int(own[at])], at - (int(ends[t]) - len(words[t]))
                    finds[t][i, start, start] = (True, 1, np.array([start]), i)
        for i, a, b in self.windows(hashes) if len(hashes) else ():
            known = self.shingles[i]
            which = np.minimum(np.searchsorted(known, hashes[a:b]), len(known) - 1)
            at = np.flatnonzero(known[which] == hashes[a:b])
            if not self._enough(i, which[at]):
                continue
            which, at = which[at], at + a
            text = np.searchsorted(ends, at, "right")
            inside = at + SHINGLE_WORDS <= ends[text]
            for t in np.unique(text[inside]).tolist():
                own = inside & (text == t)
                for find in self._copies(i, at[own] - (int(ends[t]) - len(words[t])), which[own]):
                    finds[t][i, int(find[2][0]), int(find[2][-1])] = find
        return [self._merged(t, self._named(len(w), f)) if f else [] for t, w, f in zip(texts, words, finds, strict=True)]

    def _enough(self, i, which) -> bool:
        return len(which) >= LEAST_CONTAINMENT * len(self.shingles[i]) <= len(np.unique(which))

    def _copies(self, i, at, which) -> list[tuple[bool, int, np.ndarray, int]]:
        """(in order, shingles found less those missing, their places, notice) of each copy of a notice.

        A copy ends where the text falls back by more than half the notice.  If
        only all the shingles together are enough, the notice was rearranged.
        """
        if not self._enough(i, which):
            return []
        places = self.places[i][which]
        once = np.flatnonzero(places >= 0)
        cuts = once[1:][np.diff(places[once]) < -len(self.shingles[i]) / 2]
        runs = [r for r in np.split(np.arange(len(at)), cuts) if self._enough(i, which[r])]
        return [(bool(runs), 2 * len(np.unique(which[r])) - len(self.shingles[i]), at[r], i)
                for r in runs or [np.arange(len(at))]]

    def _named(self, n_words, finds) -> dict[str, list[tuple[int, int]]]:
        """Word spans by license, without finds whose words a better fitting notice of another license explains."""
        spans: dict[str, list[tuple[int, int]]] = {}
        taken = np.full(n_words, -1)
        for in_order, _, at, i in sorted(finds.values(), key=lambda f: (f[0], f[1], self.widths[f[3]], -f[3]), reverse=True):
            own = np.unique(at[:, None] + np.arange(self.widths[i]))
            name = self.names.index(self.names[i])
            explained = (taken[own] >= 0) & ~(in_order & (taken[own] == name))
            if explained.mean() < LEAST_CONTAINMENT:
                taken[own[taken[own] < 0]] = name
                spans.setdefault(self.names[i], []).append((int(own[0]), int(own[-1]) + 1))
        return spans

    @staticmethod
    def _merged(text, spans):
        places = _word_places(text)
        found = []
        for name, own in spans.items():
            end = -1
            for a, b in sorted(own):
                if a >= end:
                    found.append([name, a, b])
                end = found[-1][2] = max(end, b)
        return sorted(((n, places[a][0], places[b - 1][1]) for n, a, b in found), key=lambda x: (x[1], x[0]))


def _word_places(text: str) -> list[tuple[int, int]]:
    """Where each word of the lower-case text lies in the text itself (a capital may become two characters)."""
    lowered = text.lower()
    places = [m.span() for m in WORD.finditer(lowered)]
    if len(lowered) == len(text):
        return places
    ends = np.cumsum([len(c.lower()) for c in text])
    return [(int(np.searchsorted(ends, a, "right")), int(np.searchsorted(ends, b - 1, "right")) + 1) for a, b in places]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """``doc_id`` and ``licenses`` (array of name, start and end) of every row.

    Overlapping finds of one license are one; words that fit several licenses
    count for the closest one.  Positions count code points, ``end`` is exclusive, and case and
    punctuation do not matter.  NULL and empty texts have none.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    span = F.struct(F.lit("").alias("name"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))
    schema = texts.select("doc_id", F.array(span).alias("licenses")).schema
    arrow = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        known = Notices(notices)
        for batch in batches:
            own = batch.column("text").to_pylist()
            blocks = np.cumsum([len(t) for t in own]) // BLOCK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(own)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                found = [[{"name": n, "start": s, "end": e} for n, s, e in x] for x in known.search(own[a:b])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(found, arrow)],
                                                 names=["doc_id", "licenses"])

    return texts.mapInArrow(run, schema)
