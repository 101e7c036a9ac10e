"""Aligned tokens against a plain walk over the byte offsets of whole texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lakegrid.llm import alignment
from lakegrid.llm.alignment import align, path_cuts, shared_ends, weigh_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def expected(rows):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet, out = alignment.byte_level_alphabet(), []
    for doc_id, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        raw_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                 else second.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if not text or b"".join(raw_a) != b"".join(raw_b):
            out.append((doc_id, 0, 0, "", []))
            continue
        ends_a, ends_b = (dict(zip(np.cumsum([len(x) for x in raw]).tolist(), ids, strict=True)) for raw, ids in ((raw_a, a), (raw_b, b)))
        shared = sorted(ends_a.keys() & ends_b.keys())
        groups = [[",".join(str(i) for e, i in ends.items() if start < e <= end) for ends in (ends_a, ends_b)]
                  for start, end in zip([0, *shared], shared, strict=False)]
        out.append((doc_id, len(a), len(b), ";".join("|".join(g) for g in groups), [(ends_a[e], ends_b[e]) for e in shared]))
    return out


def weighed(found):
    counts = Counter(x for *_, links in found for x in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(((d, n_a, n_b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x))
                   for d, n_a, n_b, g, x in found), key=str)


def check(spark, rows, tmp_path):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, links string")
    align(docs, *FILES).write.parquet(f"{tmp_path}/aligned")
    got = weigh_links(spark.read.parquet(f"{tmp_path}/aligned"), FILES[1]).collect()
    assert sorted(map(tuple, got), key=str) == weighed(expected(rows))


def test_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_ENDS", 7)
    texts = [None, "", " ", "  two  spaces ", "a\n \nb", "a \n b\r\n", "Unhappiness isn't tokenised alike.", "x\u2581y", "\u00e9\u0301 \u4e2d\u6587 \U0001f600",
             "<|endoftext|> <s> <0x41>", "a\x00b\x1c c", "word " * 3000, "q" * 3000, "\u3000wide\u00a0space \u2003 ", "1234567 890"]
    check(spark, [*enumerate(texts), (3, texts[3]), (None, "no name")], tmp_path)


def test_random_texts(spark, tmp_path):
    rnd = random.Random(3)
    signs = ["a", "The", "ing", " ", "  ", "\n", "\t", "\u00fc", "'s", "9", ".", "\u3000", "\x85", "\u0130", "-", " ", " "]
    check(spark, [(i, "".join(rnd.choices(signs, k=rnd.randrange(60)))) for i in range(400)], tmp_path)


def two_vocabularies():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        words = alignment.TwoVocabularies(first.read(), second.read())
    return words, (alignment._digits(len(words.bytes_a)), alignment._digits(len(words.bytes_b)))


def test_forgotten_words_are_encoded_again(monkeypatch):
    texts = ["one two", None, "two x\u2581y", "three  one ", "", "two one"]
    whole = [x.to_pylist() for x in alignment.align_block(texts, *two_vocabularies())]
    monkeypatch.setattr(alignment, "KEPT_TOKENS", 3)
    words = two_vocabularies()
    single = [[x.to_pylist() for x in alignment.align_block([t], *words)] for t in texts]
    assert [[x for row in single for x in row[k]] for k in range(4)] == whole


def test_many_different_words_take_bounded_memory():
    words = two_vocabularies()
    tracemalloc.start()
    for start in range(0, 400_000, 10_000):
        alignment.align_block([" ".join(f"w{i}" for i in range(start, start + 10_000))], *words)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 64 << 20


def test_no_rows(spark, tmp_path):
    check(spark, [], tmp_path)


def test_pieces_have_equal_work_and_lose_no_end():
    rnd = np.random.default_rng(5)
    for size_a, size_b in ((0, 0), (0, 9), (9, 0), (500, 20), (3, 800), (700, 700)):
        a, b = (np.sort(rnd.choice(1500, n, replace=False)) for n in (size_a, size_b))
        for work in (1, 2, 16, 5000):
            cut_a, cut_b = path_cuts(a, b, work)
            assert (cut_a[0], cut_b[0], cut_a[-1], cut_b[-1]) == (0, 0, size_a, size_b)
            assert (np.diff(cut_a + cut_b) <= work + 1).all()
            in_a, in_b = shared_ends(a, b, work)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
