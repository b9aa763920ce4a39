"""Groups of equal texts against a comparison of whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from mercato.llm.block_names import exact_duplicates

DOCS = "doc_id long, text string, block string, row string"


def plain(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    out = {}
    for body, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


def found(frame, **options):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(frame, **options).collect()}


@pytest.mark.parametrize("block_bytes", [5, 4096])
def test_groups_equal_a_comparison_of_texts(spark, block_bytes):
    rng = random.Random(3)
    texts = [rng.choice(["", "a", "ab", "abc", "é", "日本"]) * rng.randrange(9) for _ in range(150)]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(150)]
    texts += [rng.choice(texts).replace("a", rng.choice(["a ", "\na", "a\x0b", "a\xa0"])) for _ in range(150)]
    texts += ["hot"] * 200 + [None, "", " \n", "x" * 2_000, "x" * 2_000, "x" * 1_999, "x " * 2_000]
    docs = [(i * 7 % 1009, text, "clash", "clash") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    assert found(frame, block_bytes=block_bytes) == plain(docs)


def test_odd_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(4, "same", "", ""), (4, "same", "", ""), (4, "other", "", ""), (None, "sa me", "", ""), (None, None, "", "")]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.group_size, r.keep_id is None, r.kept) for r in got) == [
        (1, False, True), (1, True, True), (3, True, False), (3, True, False), (3, True, True),
    ]
