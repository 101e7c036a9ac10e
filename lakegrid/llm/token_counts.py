"""Token counts of whole texts for a SentencePiece model.

No piece of the model reaches across the start of a word, so a text's count is
the sum of its pre-tokens' counts, a pre-token being a word with the spaces
before it.  Counts come from two tiers: a broadcast table of the most frequent
words of the corpus, found with mergeable sketches (no pre-token is shuffled),
and a cache in each worker for the rest.  Neither tier changes a count.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.llm.workers import kept_in_worker

FREQUENT_WORDS = 8192
SKETCHED_WORDS = 32768
SKETCH_GROUPS = 64
# Pre-tokens of more characters are encoded each time instead of being kept.
KEPT_CHARS = 40
CACHED_WORDS = 1_000_000
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class PreTokenCounts(dict):
    """Tokens of each pre-token; those not in the table are encoded and remembered."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.frequent = {"": 1} | (frequent or {})  # one trailing space is a token of its own
        super().__init__(self.frequent)

    def __missing__(self, pre_token: str) -> int:
        n = len(self.encode(pre_token))
        if len(pre_token) <= KEPT_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = n
        return n

    def of(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")  # the model writes spaces with this character
        if "  " in text or text[0] == " " or text[-1] == " ":
            pre_tokens = [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
        else:
            pre_tokens = text.split(" ")
        return sum(map(self.__getitem__, pre_tokens))


def read_model(path: str) -> bytes:
    """A SentencePiece model file whose pieces start only at spaces and which keeps white space as it is."""
    with open(path, "rb") as f:
        model = f.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    probe = "  a  b "
    if any(SPACE in x.lstrip(SPACE) for x in pieces) or PreTokenCounts(model).of(probe) != len(processor.encode(probe)):
        raise ValueError(f"{path}: tokens of this model depend on more than one word")
    return model


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words between spaces over all documents, by sketches that are merged in two steps."""
    word = docs.select(F.explode(F.split(docs[text_col], " ")).alias("word")).filter(
        F.length("word").between(1, KEPT_CHARS))
    sketches = word.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {SKETCHED_WORDS})").alias("sketch"))
    top = sketches.groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {FREQUENT_WORDS})").alias("top"))
    return [x.item for row in top.collect() for x in row.top]  # one row, or none without words


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Counts are those of the library for the whole text, without begin, end or
    added tokens; strings that look like special tokens are ordinary text.
    NULL and empty texts have 0 of both.  The model file is read on the
    Spark driver and sent to the workers.
    """
    model = read_model(model_path)
    counts = PreTokenCounts(model)
    frequent = {w: counts[w] for w in frequent_words(docs, text_col) if SPACE not in w}
    key = ("token counts", zlib.crc32(model), zlib.crc32(repr(frequent).encode()))
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))  # the file and FREQUENT_WORDS entries
    texts = docs.select(docs[id_col].alias("doc_id"),
                        F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long").alias("n_bytes"),
                        docs[text_col].alias("text"))

    def run(batches):
        of = kept_in_worker(key, lambda: PreTokenCounts(*shared.value)).of
        for batch in batches:
            n = pa.array([of(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(run, texts.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_tokens")).schema)
