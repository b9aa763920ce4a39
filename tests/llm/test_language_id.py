"""Language identification: held-out accuracy, codes and texts without letters."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from mercato.llm.language_id import LanguageModel, codewords, identify_languages, keep_identified, learn_languages

DOCS = "doc_id long, text string, lang string, score string"


@pytest.mark.parametrize("n", [2, 4, 6, 7, 40])
def test_codewords_differ_in_many_bits(n):
    code = codewords(n)
    least = min((a != b).sum() for a, b in combinations(code, 2))
    assert least >= max(1, code.shape[1] // 4)


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    assert model.languages == ["de", "en", "es", "fr"]
    held = docs.where("doc_id % 2 = 1")
    found = {r.doc_id: r for r in identify_languages(held, model).collect()}
    truth = {r.doc_id: r.lang for r in held.select("doc_id", "lang").collect()}
    right = sum(found[i].lang_pred == lang for i, lang in truth.items())
    assert set(found) == set(truth) and right > 0.97 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_mixed_texts_are_ambiguous(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1 and length(text) > 300").select("lang", "text").collect()
    texts = {lang: [r.text[:300] for r in held if r.lang == lang][:40] for lang in model.languages}
    plain = [model.predict(t.encode()) for group in texts.values() for t in group]
    assert sum(ambiguous for *_, ambiguous in plain) <= 0.02 * len(plain)
    for a, b in combinations(model.languages, 2):  # made-up texts, half in one language and half in another
        mixed = [model.predict(f"{x} {y}".encode()) for x, y in zip(texts[a], texts[b])]
        assert sum(ambiguous for *_, ambiguous in mixed) >= 0.9 * len(mixed)
        assert max(score for _, score, ambiguous in mixed if ambiguous) < 0.9


@pytest.mark.parametrize("n", [2, 4, 7])
def test_decoding_equals_a_search_of_all_codewords(n):
    rng = np.random.default_rng(n)
    code = codewords(n)
    bits = code.shape[1]
    model = LanguageModel([f"l{i}" for i in range(n)], code, np.empty((0, bits)), np.zeros(bits), np.ones(bits))
    for i in range(200):
        margins = code[i % n] * rng.uniform(0.2, 1, bits)
        if i % 2 and n > 2:
            margins[rng.integers(bits)] *= -1  # a wrong bit
        losses = [sum(math.log1p(math.exp(-c * m)) for c, m in zip(word, margins)) for word in code]
        best = losses.index(min(losses))
        leads = [(x - losses[best]) / (code[j] != code[best]).sum() for j, x in enumerate(losses) if j != best]
        assert model.decode(margins) == (f"l{best}", pytest.approx(1 / (1 + math.exp(-6 * min(leads)))), min(leads) < 1 / 3)


def test_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en", ""), (2, "le chat est sur la table", "fr", ""), (3, None, "en", ""), (4, "word", None, "")]
    model = learn_languages(spark.createDataFrame(rows, DOCS))
    odd = [(1, None), (2, ""), (3, "12 ²+²"), (4, "漢字"), (5, "THE MAT " * 30_000), (None, "le chat"), (5, "the mat")]
    frame = spark.createDataFrame([(i, t, None, "clash") for i, t in odd], DOCS)
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(frame, model).collect()]
    assert got[:3] == [(1, "und"), (2, "und"), (3, "und")] and got[3][1] in ("en", "fr")
    assert got[4:] == [(5, "en"), (None, "fr"), (5, "en")]
    kept = keep_identified(frame, model)
    assert kept.columns == frame.columns and [r.doc_id for r in kept.collect()][-3:] == [5, None, 5]
    one = learn_languages(spark.createDataFrame(rows[:1], DOCS))
    assert {r.lang_pred for r in identify_languages(frame, one).collect()} == {"en", "und"}
    none = learn_languages(spark.createDataFrame([], DOCS))
    assert {r.lang_pred for r in identify_languages(frame, none).collect()} == {"und"}


def test_copies_count_once(spark):
    texts = [(i, f"text number {i * 7919} of {chr(97 + i % 26) * 3}", "en", "") for i in range(200)] + [(900, "un autre texte", "fr", "")]
    copies = [(1000 + i, t, lang, "") for _, t, lang, _ in texts[:40] for i in range(20)]
    once = learn_languages(spark.createDataFrame(texts, DOCS), sample_per_language=100)
    often = learn_languages(spark.createDataFrame(texts + copies, DOCS), sample_per_language=100)
    assert (once.odds == often.odds).all() and once.odds.any()
