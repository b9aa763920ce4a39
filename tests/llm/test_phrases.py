"""Collocations against a count of all phrases."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm.double_array import DoubleArray
from mercato.llm.phrases import ROW, _encoded, _symbols, collocations, phrase_counts, pieces_of

DOCS = "doc_id long, lang string, text string, phrase string, n string"


def plain(docs, min_count, top):
    counts, totals = {}, Counter()
    for _, lang, text, *_ in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for m in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = {}
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    around[p[i : i + m]] = max(a, around.get(p[i : i + m], 0))
        rows = []
        for p, a in candidates.items():
            if 100 * around.get(p, 0) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top, trie_phrases", [(2000, 1_000_000), (15, 40)])
def test_collocations_equal_a_count_of_all_phrases(spark, top, trie_phrases):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "New", "new", "york", "ÉTÉ", "été", "日本", "a", "b", "c", "\x00", "x\x1cy", " "]
    passages = ["New York city hall", "as soon as possible", "a b a b a b", "one two, three four"]
    docs = []
    for i in range(400):
        parts = []
        for _ in range(rng.randrange(12)):
            parts += [rng.choice(vocabulary) for _ in range(rng.randrange(4))] + [rng.choice(passages)] * rng.randrange(2)
        text = "".join(p + rng.choice([" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b"]) for p in parts)
        docs.append((i, rng.choice(["en", "en", "en", "fr", None, "und"]), text, "clash", "clash"))
    docs += [(900, "en", None, "", ""), (901, "en", "", "", ""), (902, "fr", "a b " * 30_000, "", ""), (902, "fr", "a b " * 30_000, "", "")]
    expected = plain(docs, 5, top)
    assert len(expected) > 40
    got = collocations(spark.createDataFrame(docs, DOCS), min_count=5, top=top, trie_phrases=trie_phrases).collect()
    assert sorted(map(tuple, got)) == expected


def test_texts_are_read_no_more_often_for_more_phrases(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rng = random.Random(8)
    rows = [([rng.randrange(1, 12) for _ in range(50)] + [0],) for _ in range(200)]
    texts = spark.createDataFrame(rows, "symbols array<bigint>").mapInArrow(counted, "symbols array<bigint>")
    found, times = [], []
    for trie_phrases in (1_000_000, 30):
        before = read.value
        found.append(sorted((tuple(p), n) for p, n in phrase_counts(texts, 5, trie_phrases).collect()))
        times.append((read.value - before) / len(rows))
    assert len(found[0]) > 10 * 30 and found[0] == found[1]
    assert times[0] == times[1] <= 4


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_double_array_counts_every_phrase():
    rng = random.Random(6)
    text = np.array([rng.choice([0, 5, 5, 9, 70, 71, 72, *range(100, 140)]) for _ in range(20_000)] + [0], np.uint64)
    counts = Counter()
    for i in range(len(text)):
        for m in (2, 3):
            if i + m <= len(text) and text[i : i + m].all():
                counts[tuple(map(int, text[i : i + m]))] += 1
    phrases = np.array([p + (0,) * (3 - len(p)) for p in counts], np.uint64)
    trie = DoubleArray(phrases)
    assert len(set(trie.state.tolist())) == len(phrases)
    assert trie.count(text)[trie.state].tolist() == list(counts.values())
    assert [tuple(w for w in phrase if w) for phrase in trie.spelled(trie.state).tolist()] == [tuple(w for w in p if w) for p in counts]


def test_a_trie_takes_little_memory_in_tasks():
    rng = np.random.default_rng(7)
    pairs = np.unique(rng.integers(1, 2_000, (50_000, 2)), axis=0).astype(np.uint64)
    phrases = np.pad(pairs, ((0, 0), (0, 2)))
    assert len(pickle.dumps(DoubleArray(phrases))) < 48 * len(phrases)


def test_stored_rows_are_short_and_cut_no_piece():
    text = b"one two three, four five. " * 5_000
    rows = [r for b in _encoded(iter([pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text, b""])], ["lang", "text"])])) for r in b.column(0)]
    symbols = [r.values.to_numpy().view(np.uint64) for r in rows]
    assert max(map(len, symbols)) <= ROW + 4 and all(s[-1] == 0 for s in symbols)
    assert np.concatenate(symbols).tolist() == [*_symbols(pieces_of(text), "en").tolist(), 0, 0]
