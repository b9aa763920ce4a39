"""Token ids in bit-packed blocks.

``write_token_blocks`` encodes every document, ends it with an id of its own and
writes the ids in ascending ``doc_id`` order. The format is a Parquet table with one
row per block:

- ``shard``, ``block``: the block's place; shards and the blocks in them are in document order
- ``doc_ids``, ``lengths``: the documents in the block and the ids that each has
- ``packed``: all ids of the block, each in the fewest bits that hold the largest id,
  lowest bit first, padded to a byte at the end

As every id has the same width, id ``i`` of a block starts at bit ``i * bits``: numpy
unpacks any range of a block at once. ``block_offsets`` gives each block's place in the
whole sequence of ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.staging import text_bytes

BLOCK_IDS = 1 << 20
CACHED_WORDS = 1_000_000
_BLOCKS = "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (at most 32), lowest bit first."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for lane in range(8):  # eight ids fill exactly ``bits`` bytes
        byte, shift = divmod(lane * bits, 8)
        value = rows[:, lane] << np.uint64(shift)
        for k in range(-(-(bits + shift) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, first: int, past: int) -> np.ndarray:
    """Ids ``first`` to ``past`` (exclusive) of a block, without touching the rest."""
    start = first * bits // 8
    part = packed[start : -(-past * bits // 8)] + bytes(8)
    at = np.arange(first, past, dtype=np.int64) * bits - 8 * start
    words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
    return (words[at >> 3] >> (at & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype("<u4")


class WordEncoder(dict):
    """Encodes texts word by word, remembering each word's ids.

    For tokenizers that drop white space and never join letters with punctuation: a text's
    ids are then those of its words in turn. ``TextEncoder`` serves all others.
    """

    _letters_first = re.compile(rb"([A-Za-z]+)([!-&(-;=?@\[-`{-~]*)")  # then no ' < > or other letters

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        parts = self._letters_first.fullmatch(word)
        if parts and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif parts:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.lower().decode())], "<u4").tobytes()
        else:
            encoded = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [b"".join(map(self.__getitem__, text.split())) for text in texts]


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]


def _blocks(encoder: Broadcast, end_id: int, bits: int, block_ids: int) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value.encode
        shard, block = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list = []
        parts: list[bytes] = []
        waiting = 0

        def row() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), bits)
            columns = [[shard], [block], [doc_ids], [[len(p) // 4 for p in parts]], [packed]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["shard", "block", "doc_ids", "lengths", "packed"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = batch.column(1)
            for i in range(0, len(ids), 256):  # few texts at a time, as some are very long
                for doc_id, encoded in zip(ids[i : i + 256], encode([t.as_py() or b"" for t in texts[i : i + 256]])):
                    doc_ids.append(doc_id)
                    parts.append(encoded + end)
                    waiting += len(encoded) // 4 + 1
                    if waiting >= block_ids:
                        yield row()
                        doc_ids, parts, waiting, block = [], [], 0, block + 1
        if parts:
            yield row()

    return blocks


def id_bits(tokenizer: Tokenizer, end_id: int) -> int:
    """Bits that hold every id of the vocabulary and the end id."""
    return max(end_id, tokenizer.get_vocab_size() - 1, 1).bit_length()


def write_token_blocks(
    docs: DataFrame,
    encoder: WordEncoder | TextEncoder,
    path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every document and write token blocks under ``path``, which must not exist.

    The encoder is broadcast, so a Python worker keeps the words it knows from task to task. A null or empty text has the end id
    alone. Rows without a ``doc_id`` come first; repeated rows are all written. A document is
    never cut, so a block may exceed ``block_ids`` by one document.
    """
    ordered = docs.select("doc_id", text_bytes().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    blocks = _blocks(shared, end_id, id_bits(encoder.tokenizer, end_id), block_ids)
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "zstd").parquet(path)


def token_ids(docs: DataFrame, encoder: WordEncoder | TextEncoder, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, with the end id last; a null or empty text has that alone."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = [ids + end for i in range(0, len(texts), 256) for ids in shared.value.encode([t.as_py() or b"" for t in texts[i : i + 256]])]
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return docs.select("doc_id", encoded(text_bytes()).alias("ids"))


def block_offsets(blocks: DataFrame) -> DataFrame:
    """(shard, block, start): how many ids come before each block.

    The running sum over all shards handles one row per shard; the other runs within shards.
    """
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return sizes.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("before")).alias("start"))


def read_token_blocks(blocks: DataFrame, bits: int, per_document: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Documents read back from token blocks, with a number that ``per_document`` makes of their ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and column ``name``.
    """

    names = ["shard", "block", "doc_id", "start", "n_tokens", name]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block, doc_ids, lengths, packed in zip(*batch.columns):
                n = np.array(lengths.as_py())
                ends = np.cumsum(n)
                ids = unpack(packed.as_py(), bits, 0, int(ends[-1]))
                made = [per_document(ids[e - k : e]) for e, k in zip(ends, n)]
                place = [np.full(len(n), shard.as_py(), np.int32), np.full(len(n), block.as_py(), np.int32)]
                columns = [*place, pa.array(doc_ids.as_py(), pa.int64()), ends - n, n, pa.array(made, pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    documents = blocks.select("shard", "block", "doc_ids", "lengths", "packed").mapInArrow(
        read, f"shard int, block int, doc_id bigint, start bigint, n_tokens bigint, {name} bigint"
    )
    offsets = block_offsets(blocks).withColumnRenamed("start", "block_start")
    start = (F.col("block_start") + F.col("start")).alias("start")
    return documents.join(offsets, ["shard", "block"]).select("doc_id", start, "n_tokens", name)
