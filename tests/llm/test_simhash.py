"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mercato.llm.simhash import bucket_keys, fingerprint, keep_one_of_each_group, link_fingerprints, near_duplicates

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int = 2) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_keys_meet_whenever_two_bits_or_fewer_differ():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.8) * (1 << rng.randrange(64))
        rows, keys = bucket_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])
        assert len(set(keys[rows == 0])) == (rows == 0).sum() <= 18


def test_groups_equal_all_pairs(spark):
    # Made-up texts: a base of many words with one changed, so that fingerprints lie a few bits apart.
    rng = random.Random(2)
    base = [f"w{rng.randrange(90)}" for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one two", "ONE  two", "É é", "a b c", "x" * 90_000]
    for _ in range(60):
        words = list(base)
        words[rng.randrange(400)] = "other"
        texts.append(" ".join(words))
    texts += texts[5:15]
    docs = [(7 * i, t, "clash") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in docs}
    expected = plain_groups(prints)
    assert 1 < len(set(expected.values())) < len(docs) - 12
    got = near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = keep_one_of_each_group(spark.createDataFrame(docs, DOCS))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_of_a_dense_ball(spark, max_bits):
    rng = random.Random(3)
    centre = rng.getrandbits(62)
    prints = {i: p for i, p in enumerate({centre ^ sum(1 << b for b in rng.sample(range(62), 2)) for _ in range(150)})}
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints.values()], "print long"), max_bits).collect()
    group = {p: p for p in prints.values()}
    for _ in range(12):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    by_id = plain_groups(prints, max_bits)
    assert len(set(group.values())) == len(set(by_id.values()))


def test_empty_null_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(3, "a b c", None), (3, "a b c", None), (None, "a b c", None), (None, "zz yy", None)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert fingerprint(None, 3) == 0
