"""Tokens of two vocabularies aligned over the same bytes.

Each text is tokenised twice, by a byte-level BPE and by a SentencePiece model,
and the byte offsets at which tokens of both end cut them into groups.  The two
ascending lists of ends are merged along a merge path: binary searches on its
diagonals divide the merge into pieces of equal work, whatever the lengths of
the texts, and each piece reports the ends that it finds in both lists.  A group
whose tokens lie in several pieces runs from the last end of an earlier piece
to the first one of a later piece.

Two tokens that end together are linked.  The bytes of one then end with those
of the other, so there are never more different links than characters in both
vocabularies, and a table of all their counts can be broadcast.
"""

from __future__ import annotations

import itertools
import json
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakegrid.llm.workers import kept_in_worker

PIECE_ENDS = 1 << 13
BLOCK_CHARS = 1 << 18
# Words that are encoded in one call.
JOINED_WORDS = 512
# Rare words are forgotten once all that are kept have more tokens than this.
KEPT_TOKENS = 1 << 20
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# A text without these can be cut before every space: no token of either vocabulary reaches across.
UNEVEN_SPACE = re.compile(r"  |[^\S ] \s")
WORD_START = re.compile(r"(?<=\S)(?= )")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 is itself, the rest follows from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(text: str) -> list[str]:
    """A space and the text in parts that both vocabularies encode apart from each other."""
    text = " " + text
    return WORD_START.split(text) if UNEVEN_SPACE.search(text) else [" " + w for w in text[1:].split(" ")]


def encode_words(words: list[str], encode, entries: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has: none if they spell other bytes.

    One call for many words is faster than many calls; words that can't be encoded together are halved until they can.
    """
    joined = "".join(words)
    if len(words) == 1 or not UNEVEN_SPACE.search(joined):
        ids = encode(joined)
        if b"".join([entries[i] for i in ids]) == joined.encode():
            ids, ends = np.array(ids, np.int32), np.cumsum([len(w.encode()) for w in words])
            return ids, np.diff(np.searchsorted(np.cumsum(lengths[ids]), ends) + 1, prepend=0)
        if len(words) == 1:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
    half = len(words) // 2
    parts = [encode_words(part, encode, entries, lengths) for part in (words[:half], words[half:])]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


class TwoVocabularies:
    """Both vocabularies, and the token ids of the words that were met lately.

    A word, with its leading space, has a number.  The ids of word ``i`` in each vocabulary are
    ``ids[starts[i]:starts[i + 1]]``: arrays for all words, since an object for each would take many times the room.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        first = Tokenizer.from_str(byte_level)
        first.encode_special_tokens = True
        second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        space = [second.piece_to_id(SPACE)]
        alphabet = byte_level_alphabet()
        entries = {i: t for t, i in first.get_vocab().items()}
        self.bytes_a = [bytes(alphabet[c] for c in entries.get(i, "") if c in alphabet) for i in range(max(entries) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i in range(second.get_piece_size()) for p in [second.id_to_piece(i)]]
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in v]) for v in (self.bytes_a, self.bytes_b))
        self.vocabularies = [(lambda text: first.encode(text, add_special_tokens=False).ids, self.bytes_a, self.lengths_a),
                             (lambda text: second.encode(text[1:]) or space, self.bytes_b, self.lengths_b)]  # a last space is a word too
        self.numbers = defaultdict(itertools.count().__next__)
        self.ids, self.starts = [np.zeros(0, np.int32)] * 2, [np.zeros(1, np.int64)] * 2
        self.spelled, self.uses = np.zeros(0, bool), np.zeros(0, np.int64)

    def _ids_of(self, k: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in vocabulary ``k``, in a row, and where each word's begin and the last one's end."""
        first = self.starts[k][words]
        size = self.starts[k][words + 1] - first
        ends = np.append(0, np.cumsum(size))
        return self.ids[k][np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)], ends

    def _forget(self) -> None:
        """Keep only the words that occurred more than once since the last time, if they leave half of the room."""
        kept = np.flatnonzero(self.uses > 1)
        if np.diff(self.starts[0])[kept].sum() > KEPT_TOKENS // 2:
            kept = kept[:0]
        words = list(self.numbers)
        self.numbers = defaultdict(itertools.count(len(kept)).__next__, {words[i]: n for n, i in enumerate(kept.tolist())})
        self.ids, self.starts = map(list, zip(*[self._ids_of(k, kept) for k in range(2)], strict=True))
        self.spelled, self.uses = self.spelled[kept], np.zeros(len(kept), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode the words whose numbers follow those of all earlier ones."""
        spelled = np.ones(len(words), bool)
        for k, vocabulary in enumerate(self.vocabularies):
            ids, sizes = zip(*[encode_words(words[at:at + JOINED_WORDS], *vocabulary) for at in range(0, len(words), JOINED_WORDS)], strict=True)
            sizes = np.concatenate(sizes)
            spelled &= sizes > 0
            self.ids[k] = np.concatenate((self.ids[k], *ids))
            self.starts[k] = np.append(self.starts[k], self.starts[k][-1] + np.cumsum(sizes))
        self.spelled = np.append(self.spelled, spelled)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary: the ids of a space and the text, for all texts in a row, and where each text's begin and the last one's end.

        A text has none if it is empty or one of the vocabularies spells other bytes.
        """
        if len(self.ids[0]) > KEPT_TOKENS:
            self._forget()
        known, words = len(self.spelled), [np.zeros(0, np.int64)]
        for text in texts:
            split = split_words(text) if text else []
            words.append(np.fromiter(map(self.numbers.__getitem__, split), np.int64, len(split)))
        if len(self.numbers) > known:
            self._learn(list(itertools.islice(self.numbers, known, None)))
        sizes, words = np.array([len(x) for x in words]), np.concatenate(words)
        self.uses = np.bincount(words, minlength=len(self.numbers)) + np.pad(self.uses, (0, len(self.numbers) - known))
        odd = np.diff(np.append(0, np.cumsum(~self.spelled[words]))[np.cumsum(sizes)], prepend=0) > 0
        words, cuts = words[np.repeat(~odd, sizes)], np.cumsum(np.where(odd, 0, sizes))
        return [(ids, ends[cuts]) for ids, ends in (self._ids_of(k, words) for k in range(2))]


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of each ascending list lie before every ``work``-th step of their merge, from 0 to all of them."""
    step = np.minimum(np.arange(0, len(a) + len(b) + work, work), len(a) + len(b))
    low, high = np.maximum(step - len(b), 0), np.minimum(step, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(step - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(searching & more, middle + 1, low), np.where(searching & ~more, middle, high)
    taken = step - low
    if len(a) and len(b):  # an end in both lists isn't parted
        taken = taken + ((low > 0) & (taken < len(b)) & (a[low - 1] == b[np.minimum(taken, len(b) - 1)]))
    return low, taken


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two strictly ascending lists share stand in each of them."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at_a, at_b = path_cuts(a, b, work)
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:], strict=False):
        if a0 < a1 and b0 < b1:
            place = np.searchsorted(b[b0:b1], a[a0:a1])
            same = np.flatnonzero(b[b0:b1][np.minimum(place, b1 - b0 - 1)] == a[a0:a1])
            in_a.append(a0 + same)
            in_b.append(b0 + place[same])
    return np.concatenate(in_a), np.concatenate(in_b)


def _digits(size: int) -> np.ndarray:
    """The decimal digits of every id below ``size``, then room for a sign; unused bytes are 0."""
    return np.char.encode(np.arange(size).astype(str), "ascii").astype(f"S{len(str(size)) + 1}").view(np.uint8).reshape(size, -1)


def _spell(ids: np.ndarray, digits: np.ndarray, last: np.ndarray, sign: str) -> np.ndarray:
    spelled = digits[ids]
    spelled[:, -1] = ord(",")
    spelled[last, -1] = ord(sign)
    return spelled


def align_block(texts: list[str | None], words: TwoVocabularies, digits: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """Token counts, groups and links of each text; see :func:`align`."""
    (a, doc_a), (b, doc_b) = words.encode(texts)
    last_a, last_b = shared_ends(np.cumsum(words.lengths_a[a]), np.cumsum(words.lengths_b[b]))

    group = np.arange(len(last_a))
    group_a, group_b = (np.repeat(group, np.diff(x, prepend=-1)) for x in (last_a, last_b))
    width = max(d.shape[1] for d in digits)
    spelled = np.zeros((len(a) + len(b), width), np.uint8)
    spelled[np.arange(len(a)) + np.append(-1, last_b)[group_a] + 1, -digits[0].shape[1]:] = _spell(a, digits[0], last_a, "|")
    spelled[np.arange(len(b)) + last_a[group_b] + 1, -digits[1].shape[1]:] = _spell(b, digits[1], last_b, ";")
    ends = np.append(0, np.cumsum(np.count_nonzero(spelled, axis=1)))[doc_a + doc_b].tolist()
    listed = spelled[spelled != 0].tobytes().decode()

    cuts = np.searchsorted(last_a, doc_a)
    codes = a[last_a].astype(np.int64) * len(words.bytes_b) + b[last_b]
    return [pa.array(np.diff(doc_a)), pa.array(np.diff(doc_b)),
            pa.array([listed[i:max(i, j - 1)] for i, j in zip(ends, ends[1:], strict=False)], pa.string()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(codes))]


def _blocks(texts: pa.Array):
    """Slices of about ``BLOCK_CHARS`` bytes of text, each of one row at least."""
    held = np.cumsum([0] + [x or 0 for x in pa.compute.binary_length(texts).to_pylist()])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(held, held[at] + BLOCK_CHARS, "right")) - 1)
        yield at, end - at
        at = end


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """The tokens of every text in both vocabularies and how they lie over each other.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of the byte-level and of the piece
    vocabulary, over a space and the text), ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of
    each group in order) and ``links``, one for each pair of tokens that end together, which is
    also one for each group: the first id times the size of the piece vocabulary, plus the second.

    A text that is NULL, empty or not spelled exactly by both vocabularies has no tokens.  Strings
    that look like special tokens are ordinary text.  Repeated rows stay repeated, and an empty
    table gives an empty result.
    """
    with open(byte_level_path, encoding="utf-8") as f:
        byte_level = f.read()
    with open(pieces_path, "rb") as f:
        pieces = f.read()
    if json.loads(byte_level).get("pre_tokenizer", {}).get("type") != "ByteLevel":
        raise ValueError(f"{byte_level_path}: not a byte-level vocabulary")
    key = ("two vocabularies", zlib.crc32(byte_level.encode()), zlib.crc32(pieces))
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # the two files
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def make():
        words = TwoVocabularies(*shared.value)
        return words, (_digits(len(words.bytes_a)), _digits(len(words.bytes_b)))

    def run(batches):
        words, digits = kept_in_worker(key, make)
        for batch in batches:
            for at, n in _blocks(batch.column("text")):
                part = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *align_block(part.column("text").to_pylist(), words, digits)],
                    names=["doc_id", "n_a", "n_b", "groups", "links"])

    zero = F.lit(0).cast("long")
    schema = texts.select("doc_id", zero.alias("n_a"), zero.alias("n_b"), F.lit("").alias("groups"), F.array(zero).alias("links"))
    return texts.mapInArrow(run, schema.schema)


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``link``, how often it occurs in all texts (``n``) and whether no other link of its piece occurs more often (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    most = counts.groupBy((F.col("link") % pieces).alias("piece")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("link") % pieces == F.col("piece")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, pieces_path: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the most frequent of their piece) and ``count_sum``
    (the counts of all links of the text, added up) in place of ``links``.

    ``aligned`` is read twice, so it should be stored.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    table = link_counts(aligned, pieces).orderBy("link").toArrow()  # at most one row for each character of the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "n", "best")))
    kept = aligned.drop("links")
    names = kept.columns

    def run(batches):
        link, n, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(link, links.flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum([0] + pa.compute.list_value_length(links).to_pylist())
            added = [np.diff(np.append(0, np.cumsum(x[at].astype(np.int64)))[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(x) for x in (np.diff(ends), *added)],
                names=[*names, "n_links", "n_best", "count_sum"])

    zero = F.lit(0).cast("long")
    schema = kept.select("*", zero.alias("n_links"), zero.alias("n_best"), zero.alias("count_sum"))
    return aligned.mapInArrow(run, schema.schema)
