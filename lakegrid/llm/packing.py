"""Packing of tokenised documents into training sequences.

Texts are tokenised and, only where they are longer than a sequence, cut into
pieces.  Pieces are then placed one after another, long ones first, by the
sum-of-squares rule: of the open sequences with room, take the one after which
the squared counts of open sequences, one count for each size of remaining gap,
have the smallest sum.  That keeps many different gaps open for the pieces to
come.  A new sequence is opened when none has room.

Placing needs only the lengths.  Pieces are dealt at random into shares of
about ``SHARE_PIECES``, each packed in one task, so the waste is that of a one
last sequence in each share.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakegrid.llm.workers import kept_in_worker
from lakegrid.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 1
SHARE_PIECES = 10_000
KEPT_CHARS = 40
CACHED_WORDS = 400_000


class WordIds(dict):
    """Token ids of each word, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        loaded = Tokenizer.from_str(tokenizer)
        self.encode, self.merge = loaded.encode, loaded.model.tokenize

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,!?")
        if stem != word and stem.isascii() and stem.isalpha():  # other letters can end in a mark once in lower case
            return self[stem] + self[word[len(stem):]]  # these letters and signs never share a token
        if word.isascii() and word.isalpha() and not word.islower():
            return self[word.lower()]
        if word.isascii() and word.isalpha():  # what normalising and splitting leave as it is
            found = [t.id for t in self.merge(word)]
        else:
            found = self.encode(word, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= KEPT_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def read_tokenizer(path: str) -> str:
    """A tokenizer file, if it ignores case and white space and parts letters from signs."""
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    probe = "  One two\n\nthree, 4  "
    if WordIds(tokenizer).of(probe) != np.array(
            Tokenizer.from_str(tokenizer).encode(probe, add_special_tokens=False).ids, "<u4").tobytes():
        raise ValueError(f"{path}: tokens of this vocabulary depend on more than one word")
    return tokenizer


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """The token ids of every document, with an end token, in pieces of at most ``SEQUENCE_TOKENS``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` and, on request, the ``ids`` themselves.  A NULL text is
    an empty one and has only the end token.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    key = ("word ids", zlib.crc32(tokenizer.encode()))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * SEQUENCE_TOKENS

    def run(batches):
        of = kept_in_worker(key, lambda: WordIds(shared.value)).of
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                cut = []
                for row, text in enumerate(part.column("text")):
                    ids = of(text.as_py()) + end
                    cut += [(row, i // 4, ids[i:i + width]) for i in range(0, len(ids), width)]
                rows, starts, ids = zip(*cut, strict=True)
                columns = [part.column("doc_id").take(pa.array(rows)),
                           pa.array([s // SEQUENCE_TOKENS for s in starts], pa.int32()), pa.array(starts, pa.int64()),
                           pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = texts.select("doc_id", F.lit(0).alias("piece"), *[
        F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32")])
    if with_ids:
        schema = schema.withColumn("ids", F.array(F.lit(0)))
    names = schema.columns
    return texts.mapInArrow(run, schema.schema)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, pieces being placed in the given order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by remaining gap
    count, used = np.zeros(size + 1, np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        # Half the change of the sum when a sequence goes from gap g to g - n, less a constant; gap 0 is not counted.
        change = (count[:size + 1 - n] - count[n:]).astype(float)
        change[0] -= 0.5
        change[count[n:] == 0] = np.inf
        gap = int(change.argmin()) + n
        if change[gap - n] == np.inf:
            gap, target, used = size, used, used + 1
        else:
            target = opened[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = target, size - gap
        if gap > n:
            opened[gap - n].append(target)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Every piece of 1 to ``SEQUENCE_TOKENS`` tokens gets a place; all its columns stay.
    """
    rows = cut_lineage(pieces)
    shares = max(1, -(-rows.count() // SHARE_PIECES))
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = rows.select(F.pmod(key, F.lit(shares)).alias("share"), "*")
    schema = dealt.drop("share").withColumn("sequence_id", F.lit(0).cast("long")).withColumn(
        "offset", F.lit(0).cast("long"))

    def run(share):
        lengths = share.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = place(lengths[order], SEQUENCE_TOKENS)
        first = share.column("share")[0].as_py() << 32
        return (share.take(pa.array(order)).drop_columns("share")
                .append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset)))

    return dealt.groupBy("share").applyInArrow(run, schema.schema)
