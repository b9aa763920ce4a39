"""Benchmark passages against a search that looks at every position."""

from __future__ import annotations

import random
import re

from mercato.llm.decontaminate import benchmark_passages, remove_contaminated
from mercato.llm.wu_manber import PatternSet

DOCS = "doc_id long, text string, n_words string"
BENCH = "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, n=10):
    out = {}
    for doc_id, text, *_ in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            for i in range(max(1, len(w) - n + 1) if w else 0):
                window = w[i : i + n]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(ids))
    return out


def test_occurrences_of_many_patterns():
    rng = random.Random(4)
    for _ in range(200):
        text = bytes(rng.choice(b"abc") for _ in range(60))
        patterns = list({bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 12))) for _ in range(6)})
        expected = sorted((i, p) for p in patterns for i in range(61) if text.startswith(p, i) and i + len(p) <= 60)
        assert sorted(PatternSet(patterns).occurrences(text)) == expected


def test_passages_equal_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["Tea", "cup", "é", "42", "of", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 14, 30])))) for i in range(12, 24)]
    items += [(7, None), (8, ""), (9, "!!"), (100, items[-1][1])]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(60))), "clash") for i in range(40)]
    docs += [(50 + i, f"Start-{t.upper()}.\nend", None) for i, t in items if t] + [(200, None, None), (201, "\x00 \x7f", None)]
    docs += [(300, "word " * 30_000 + items[5][1], None)]
    table, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, BENCH)
    expected = plain(docs, items)
    assert any(e[1] for e in expected.values()) and not all(e[1] for e in expected.values())
    for block in (200_000, 25):  # in one block, and in several
        got = benchmark_passages(table, bench, block_patterns=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    kept = remove_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], BENCH)
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None)], DOCS)
    assert [tuple(r)[:3] for r in benchmark_passages(docs, none).collect()] == [(1, 2, 0)]
    assert benchmark_passages(docs.limit(0), none).count() == 0
    item = spark.createDataFrame([(None, "b")], BENCH)
    assert [tuple(r)[:3] for r in benchmark_passages(docs, item).collect()] == [(1, 2, 1)]
