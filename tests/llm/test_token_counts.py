"""Token counts against the library's own for whole texts."""

from __future__ import annotations

import os

import duckdb
import pytest
import sentencepiece

from lakegrid.llm import token_counts
from lakegrid.llm.token_counts import PreTokenCounts, count_tokens, read_model

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a", " a", "a ", "a  b", "  a   b  ", "a\nb\tc\r\n d", "<s> </s><unk> <0x41>", "▁x ▁ y", "x▁y",
       "a\x00b", "éé 漢字 \U0001f600", "x" * 3000, "word " * 5000, "\n\n  \n", "a b　c", "();\r\n\t});\r"]


def test_odd_texts():
    whole = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode
    counts = PreTokenCounts(read_model(MODEL))
    assert [counts.of(t) for t in ODD] == [len(whole(t)) for t in ODD]


def test_counts_stay_right_when_the_cache_is_full(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 5)
    counts = PreTokenCounts(read_model(MODEL), {"a": 1})
    text = "one two three a four five six seven one two a"
    assert counts.of(text) == len(sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(text))
    assert len(counts) <= 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    rows = duckdb.sql(f"select doc_id, text from read_parquet('{path}')").fetchall()
    texts = [t or "" for _, t in rows]
    lengths = map(len, sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts))
    want = sorted(((d, len(t.encode()), n) for (d, _), t, n in zip(rows, texts, lengths, strict=True)), key=str)
    assert sorted(map(tuple, count_tokens(spark.read.parquet(path), MODEL).collect()), key=str) == want


def test_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "a b", 4), (1, None, 3)], "doc_id long, text string, n_tokens int")
    assert sorted(map(tuple, count_tokens(docs, MODEL).collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 3, 2)]
    assert count_tokens(docs.limit(0), MODEL).count() == 0
