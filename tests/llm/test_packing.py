"""Packed sequences: every token placed once, none overlapping, and little room wasted."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mercato.llm.jobs import END_ID, word_encoder
from mercato.llm.packing import SEQUENCE_LENGTHS, best_fit, pack_sequences, training_sequences
from mercato.llm.token_files import token_ids


def check_sequences(rows, lengths):
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.position, r.n_tokens, r.sequence_length))
        by_doc[r.doc_id].append((r.first, r.n_tokens))
    for pieces in by_sequence.values():
        at = 0
        for position, n, _ in sorted(pieces):
            assert position == at
            at += n
        assert {p[2] for p in pieces} == {min(x for x in lengths if x >= at)}
    return by_sequence, by_doc


def test_every_token_is_placed_once(spark):
    rng = random.Random(8)
    sizes = [(i, int(rng.lognormvariate(6, 1.5)) + 1, "clash") for i in range(5000)] + [(9000, 100_003, ""), (9001, 8192, "")]
    frame = spark.createDataFrame(sizes + [(9002, 0, ""), (9003, None, "")], "doc_id long, n_tokens int, position string")
    sequences, docs = check_sequences(pack_sequences(frame).collect(), SEQUENCE_LENGTHS)
    assert set(docs) == {i for i, *_ in sizes}
    for i, n, _ in sizes:
        at = 0
        for first, k in sorted(docs[i]):
            assert first == at
            at += k
        assert at == n
    room = sum(pieces[0][2] for pieces in sequences.values())
    assert room < 1.05 * sum(n for _, n, _ in sizes)


def test_least_room_and_downsizing():
    sequence, position, final = best_fit([60, 50, 40, 30, 4], [10, 64, 100])
    assert len(final) == len(set(sequence)) and sum(final) <= 264
    assert best_fit([5], [10, 64, 100])[2] == [10]
    assert best_fit([], [10]) == ([], [], [])


def test_odd_rows(spark):
    schema = "doc_id long, n_tokens long"
    rows = pack_sequences(spark.createDataFrame([(None, 3), (None, 3), (1, 2), (1, 2)], schema), [4]).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (0, 3), (1, 2), (1, 2)]
    assert pack_sequences(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(spark.createDataFrame([], schema), [])


def test_sequences_hold_every_document_once(spark):
    encoder = word_encoder()
    rng = random.Random(4)
    words = ["plain", "words,", "hyphen-ated", "Ünïcödé", "12345", "don't"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60))), "clash") for i in range(300)]
    docs += [(900, None, ""), (900, "again", ""), (None, "no id", ""), (901, "long " * 500, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, ids string")
    expected = defaultdict(list)
    for doc_id, text, _ in docs:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id].append([*ids, END_ID])
    places, sequences = training_sequences(token_ids(frame, encoder, END_ID), [64, 128])
    assert places.count() > len(docs)
    found = defaultdict(list)
    for s in sequences.collect():
        assert len(s.ids) == sum(s.sizes) <= s.sequence_length in (64, 128)
        at = 0
        for doc_id, size in zip(s.doc_ids, s.sizes):
            found[doc_id] += s.ids[at : at + size]
            at += size
    assert {d: sorted(i for ids in rows for i in ids) for d, rows in expected.items()} == {d: sorted(ids) for d, ids in found.items()}


def test_ids_stay_in_their_task(spark, tmp_path):
    docs = [(i, [i] * (i % 150)) for i in range(600)] + [(None, [7] * 5), (3, [3] * 3), (900, None)]
    frame = spark.createDataFrame(docs, "doc_id long, ids array<int>").repartition(3)
    places, sequences = training_sequences(frame, [64, 128], str(tmp_path / "sequences"), group_tokens=5_000)
    by_sequence, by_doc = check_sequences(places.collect(), [64, 128])
    rows = sequences.collect()
    assert len(rows) == len(by_sequence) and {r.sequence_id for r in rows} == set(by_sequence)
    for r in rows:
        assert r.ids == [d or 7 for d, n in zip(r.doc_ids, r.sizes) for _ in range(n)]
        assert [n for _, n, _ in sorted(by_sequence[r.sequence_id])] == r.sizes
    assert {d: sum(n for _, n in pieces) for d, pieces in by_doc.items()} == {i: i % 150 for i in range(600) if i % 150} | {None: 5, 3: 6}
    assert sum(r.sequence_length for r in rows) < 1.1 * sum(len(ids or []) for _, ids in docs)
