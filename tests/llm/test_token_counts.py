"""Piece counts against plain greedy longest match."""

from __future__ import annotations

import os
import random

from mercato.llm.token_counts import WORD_END, PieceCounter, byte_pieces, token_counts


def greedy(word: bytes, pieces: set[bytes]) -> int:
    n = at = 0
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 0)
        if not size:
            return 1
        n, at = n + 1, at + size
    return n


def test_counts_equal_greedy_match_on_random_vocabularies():
    rng = random.Random(7)
    for _ in range(300):
        pieces = {bytes(rng.choices(b"abc", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(30):
            word = bytes(rng.choices(b"abc", k=rng.randrange(1, 14)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = byte_pieces(f.read())
    texts = ["The tokenizer counts, école ß漢!", None, "", " \n", "x" * 50_000, "a b", "a b"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    known = set(pieces)
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs, pieces).collect()}
    words = {i: (t or "").encode().lower().split() for i, t in enumerate(texts) if i != 4}
    for i, ws in words.items():
        assert got[i] == (len(ws), sum(greedy(w + WORD_END, known) for w in ws))
    assert got[4][0] == 1 and got[4][1] > 1000
    assert token_counts(docs.limit(0), pieces).count() == 0
