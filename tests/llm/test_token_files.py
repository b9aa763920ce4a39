"""Bit-packed token blocks: exact round trips against whole-text encoding."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm.staging import new_folder
from mercato.llm.token_files import TextEncoder, WordEncoder, id_bits, pack, read_token_blocks, unpack, write_token_blocks


@pytest.fixture(scope="module")
def word_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_pack_round_trip_and_random_access(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 7, 8, 9, 1001):
        ids = rng.integers(0, 1 << bits, n).astype("<u4")
        packed = pack(ids, bits)
        assert len(packed) == -(-n * bits // 8)
        assert (unpack(packed, bits, 0, n) == ids).all()
        assert (unpack(packed, bits, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_word_encoder_equals_whole_texts(word_json, spark, sf001):
    tokenizer = Tokenizer.from_str(word_json)
    rng = random.Random(6)
    # Made-up strings from characters on which normalisation and splitting differ.
    alphabet = "aZé ß̸́<=>|'sST\"09.,\t\n\r\x0b\x0c\x1c\x85  İſΣςÅͅ%#!٣²漢\U0001f600~`_-"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["It's o'clock", "<|endoftext|> a<|startoftext|>b", "don't. 'll!!", "A" * 300 + "."]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    data = [t.encode() for t in texts]
    assert WordEncoder(tokenizer).encode(data) == TextEncoder(tokenizer).encode(data)


@pytest.mark.parametrize("encoder", [WordEncoder, TextEncoder])
def test_files_hold_documents_in_order(spark, word_json, encoder):
    docs = [(i * 37 % 101, f"Text {i} " * (i % 9), "clash") for i in range(101)] + [(500, None, ""), (501, "long " * 40_000, "")]
    path = new_folder(spark, "tokens")
    frame = spark.createDataFrame(docs, "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_str(word_json)
    write_token_blocks(frame, encoder(tokenizer), path, end_id=1, block_ids=100)
    blocks = spark.read.parquet(path)
    assert blocks.count() > 10
    rows = read_token_blocks(blocks, id_bits(tokenizer, 1), lambda ids: crc32(ids.tobytes()), "crc").collect()
    start, expected = 0, []
    for doc_id, text, _ in sorted(docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows)) == expected


def test_empty_table(spark, word_json):
    path = new_folder(spark, "tokens")
    write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), TextEncoder(Tokenizer.from_str(word_json)), path, end_id=1)
    blocks = spark.read.schema("shard int, block int, doc_ids array<bigint>, lengths array<bigint>, packed binary").parquet(path)
    assert read_token_blocks(blocks, 16, len, "n").count() == 0
