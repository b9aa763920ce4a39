"""Removed passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from mercato.llm.repeats import remove_repeats, repeated_passages

DOCS = "doc_id long, text string, places string"


def plain(docs, n):
    first = {}
    texts = {i: (t or "").split() for i, t, _ in docs}
    for i in sorted(texts):
        for k in range(len(texts[i]) - n + 1):
            first.setdefault(tuple(texts[i][k : k + n]), i)
    out = {}
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - n + 1) if first[tuple(words[k : k + n])] < i for j in range(n)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("records", [10_000, 7])
def test_removal_equals_all_windows(spark, records):
    rng = random.Random(12)
    passages = [[f"p{rng.randrange(40)}" for _ in range(rng.randrange(10, 40))] for _ in range(12)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(15))]
            passage = rng.choice(passages)
            cut = rng.randrange(6)
            words += passage[cut : len(passage) - rng.randrange(6)]
        docs.append((i * 31 % 121, " ".join(words), "clash"))
    docs += [(500, docs[3][1], ""), (501, docs[3][1].replace(" ", "\n"), ""), (502, None, ""), (503, "", ""), (504, "a " * 40_000, ""), (505, "a " * 20, "")]
    expected = plain(docs, 13)
    assert sum(e[1] > 0 for e in expected.values()) > 50
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    try:
        got = remove_repeats(spark.createDataFrame(docs, DOCS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


def test_odd_rows(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(4, text, ""), (4, text, ""), (None, text, ""), (9, text, "")]
    got = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (4, 0), (4, 0), (9, 20)]


def test_rows_that_share_an_id_but_not_the_text(spark):
    shared, other = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    rows = [(1, f"{other} x", ""), (4, "short", ""), (4, f"{shared} {other}", ""), (4, f"y {shared}", ""), (9, f"z {shared}", "")]
    got = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 21, 0), (4, 1, 0), (4, 21, 0), (4, 40, 20), (9, 21, 20)]


def test_paths_end_where_documents_part(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abc")
    rows = [(1, f"{a} {b}", ""), (2, f"{b} {c}", ""), (3, f"{a} {b} {c}", "")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # no two documents meet in a batch
    try:
        got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Document 3 has three paths: windows of 1 alone, those of 1 and 2, and those of 2 alone.
    assert sorted((r.doc_id, r.place, r.edges) for r in got) == [(2, 0, 18), (3, 0, 30), (3, 30, 18), (3, 48, 30)]
