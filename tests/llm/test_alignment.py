"""Aligned tokens against whole-text encoding and a comparison of all token pairs."""

from __future__ import annotations

import os
import pickle
import random
from collections import Counter

import pytest

from mercato.llm.alignment import TokenizerPair, align_tokens, with_pair_counts

DOCS = "doc_id long, text string, links string, n_best string"


@pytest.fixture(scope="module")
def pair(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return spark.sparkContext.broadcast(TokenizerPair(a.read(), b.read()))


def plain(pair, docs):
    """All pairs of token occurrences are compared, and texts are encoded in one go."""
    found, counts = [], Counter()
    for doc_id, text, *_ in docs:
        a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        sides = []
        for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(table[i]), i))
                at += len(table[i])
            sides.append((spans, b"".join(table[i] for i in ids)))
        (a, a_text), (b, b_text) = sides
        if not text or not a_text == b_text == b" " + text.encode():
            a, b = [], []
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in (a, b)))
            start = end
        found.append((doc_id, len(a), len(b), len(groups), len(links), ";".join(groups), links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return sorted((*row[:6], sum(counts[p] == highest[p[1]] for p in row[6]), sum(counts[p] for p in row[6])) for row in found)


@pytest.mark.parametrize("pairs", [4_000_000, 300])
def test_alignment_equals_a_comparison_of_all_pairs(spark, pair, pairs):
    rng = random.Random(2)
    words = ["the", "Thinking", "naïve", "日本語", "don't", "1234567", "x", "🙂", "<|endoftext|>", "<s>", "</s>", "_", "\x1c", "a b", "...", "ered", "\u2028", "é", "\xa0", "\x85"]
    gaps = [" "] * 20 + ["\n", "\n\n", "  ", "   ", "\t", " \n", "\n ", "\r\n", "", "", "\u3000"]
    docs = [(i, "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(25))), "clash", "") for i in range(400)]
    docs += [(500, None, "", ""), (501, "", "", ""), (502, " ", "", ""), (503, "a▁b", "", ""), (504, "\n", "", ""), (505, "same", "", ""), (505, "same", "", "")]
    expected = plain(pair.value, docs)
    assert sum(row[1] > 0 for row in expected) > 350
    got = with_pair_counts(align_tokens(spark.createDataFrame(docs, DOCS), pair), pair, pairs)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect())) == expected


def test_long_and_missing_texts(spark, pair):
    assert with_pair_counts(align_tokens(spark.createDataFrame([], DOCS), pair), pair).count() == 0
    row = align_tokens(spark.createDataFrame([(None, "long text " * 50_000, "", "")], DOCS), pair).first()
    assert row.doc_id is None and row.n_a == row.n_groups == 100_001 and row.n_b == 100_001


def test_known_parts_are_not_aligned_again(pair, monkeypatch):
    tokenizers = pickle.loads(pickle.dumps(pair.value))
    tokenizers.align(["Thinking naïve", "x\ndon't"])
    new = "naïve\ndon't naïve\ndon't"
    expected = pair.value.align([new])
    monkeypatch.setattr(tokenizers, "_align_new", None)
    assert tokenizers.align([new]) == expected and expected[0][0] > 3
