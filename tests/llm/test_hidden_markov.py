"""The model against direct sums over all state paths, and its scores on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.hidden_markov import ENDING_CLASSES, OWN_CLASSES, HiddenMarkovModel, score_texts, train

DOCS = "doc_id long, text string, score string, training string"


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(13)
    model = HiddenMarkovModel.normalised(rng.random(2), rng.random((2, 2)), rng.random((2, 3)))
    texts = [np.array(t) for t in ([0, 2, 1, 1], [1], [2, 2], [0, 1, 0, 2, 1])]

    def paths(text):
        for path in product(range(2), repeat=len(text)):
            chance = model.start[path[0]] * model.emit[path[0], text[0]]
            for (a, b), seen in zip(zip(path, path[1:]), text[1:]):
                chance *= model.move[a, b] * model.emit[b, seen]
            yield path, chance

    expected = [math.log10(sum(c for _, c in paths(t))) for t in texts]
    assert model.log10_likelihoods(texts) == pytest.approx(expected)
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3))
    for text in texts:
        total = sum(c for _, c in paths(text))
        for path, chance in paths(text):
            start[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                move[a, b] += chance / total
            for s, seen in zip(path, text):
                emit[s, seen] += chance / total
    for got, want in zip(model.expected_counts(texts), (start, move, emit)):
        assert got == pytest.approx(want)


def test_scores_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in score_texts(docs, ~held).collect()}
    rows = docs.select("doc_id", "text").collect()
    tokens = {r.doc_id: [*r.text.encode().lower().split(), b""] for r in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)
        assert got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i in tokens if i % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_of_all_texts_of_one_word_add_up(spark):
    """A text is one of the known words or unknown; with what ends at once or goes on that is at most one."""
    docs = [(i, t, "", "") for i, t in enumerate(["a b a", "b c", "a", None, "", "c c c c"])]
    tries = [(100 + i, t, "", "") for i, t in enumerate(["", "a", "b", "c"])]
    frame = spark.createDataFrame(docs + tries, DOCS)
    got = {r.doc_id: r.score for r in score_texts(frame, F.col("doc_id") < 100, states=2, passes=2).collect()}
    assert 0.1 < sum(10 ** got[i] for i in range(100, 104)) <= 1


def test_odd_tables(spark):
    assert score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0
    rows = [(1, "a b", "", ""), (1, "a b", "", ""), (None, None, "", "")]
    got = score_texts(spark.createDataFrame(rows, DOCS), F.lit(False), passes=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(0, 1, 0, 0), (1, 6, 0, 0)]


def test_training_follows_a_text_to_its_end(spark):
    """One pass over long texts against a plain forward-backward: one start a text, every transition."""
    rng = np.random.default_rng(14)
    texts = [rng.integers(0, 5, n) for n in (1000, 129, 128, 1)]
    guess = HiddenMarkovModel.first_guess(2, OWN_CLASSES + ENDING_CLASSES)
    start, move = np.full(2, 0.01), np.full((2, 2), 0.01)
    for text in texts:
        forward, backward = [guess.start * guess.emit[:, text[0]]], [np.ones(2)]
        for seen in text[1:]:
            forward.append(forward[-1] @ guess.move * guess.emit[:, seen])
            forward[-1] /= forward[-1].sum()
        for seen in text[:0:-1]:
            backward.insert(0, guess.move @ (guess.emit[:, seen] * backward[0]))
            backward[0] /= backward[0].sum()
        start += forward[0] * backward[0] / (forward[0] @ backward[0])
        for t in range(1, len(text)):
            both = forward[t - 1][:, None] * guess.move * guess.emit[:, text[t]] * backward[t]
            move += both / both.sum()
    coded = spark.createDataFrame([(bytearray(t.astype("<i2").tobytes()),) for t in texts], "classes binary")
    model = train(coded, states=2, passes=1)
    assert model.start == pytest.approx(start / start.sum())
    assert model.move == pytest.approx(move / move.sum(axis=1, keepdims=True))
