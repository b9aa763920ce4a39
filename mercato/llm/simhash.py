"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles. Documents whose fingerprints differ in at most ``max_bits``
bits are linked, and linked documents form a group.

Links are found without comparing all pairs:

1. A fingerprint is cut into three segments. Two errors leave one segment
   intact, and the segment after it has at most two.
2. The segment after it is decoded with the binary Golay code to the indices of
   the codewords within distance four: one index, or six. Two segments that
   differ in up to two bits always share one. The intact segment and one index
   make a key, so a fingerprint has 3 to 18 keys and near fingerprints meet.
3. Fingerprints that share a key are compared bit by bit. Where thousands of near
   copies share one, each is listed under itself and its one-bit neighbours outside
   the intact segment instead. Two with that key meet in such a list only if they
   differ in at most two bits, and no list has more than 65 members, so the work
   stays in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.staging import text_bytes, written

HASH_SEED = 42
SEGMENT_BITS = (22, 21, 21)
GOLAY_LENGTH = 23
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 2
COMPARED = 64  # fingerprints with one key that are compared pair by pair


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i : j - 1], HASH_SEED) for i, j in zip(starts, last)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def _fingerprint_column(shingle_words: int):
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of a word's low 12 and high 11 bits, and per syndrome six error patterns.

    The patterns are those of weight four or less; a syndrome with a single one repeats it.
    """
    unit = []
    for i in range(GOLAY_LENGTH):
        rest = 1 << i
        for shift in range(i, 10, -1):
            if rest >> shift & 1:
                rest ^= GOLAY_GENERATOR << (shift - 11)
        unit.append(rest)

    def syndromes(first: int, n: int) -> np.ndarray:
        table = np.zeros(1 << n, np.int64)
        for i in range(n):
            table[1 << i : 2 << i] = table[: 1 << i] ^ unit[first + i]
        return table

    found: dict[int, list[int]] = {}
    for weight in range(5):
        for places in combinations(range(GOLAY_LENGTH), weight):
            syndrome = 0
            for i in places:
                syndrome ^= unit[i]
            found.setdefault(syndrome, []).append(sum(1 << i for i in places))
    patterns = np.array([(found[s] * 6)[:6] for s in range(1 << 11)], np.int64)
    return syndromes(0, 12), syndromes(12, 11), patterns


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word, the 12-bit indices of the codewords within distance four, six columns."""
    low, high, patterns = _golay_tables()
    syndrome = low[words & 0xFFF] ^ high[words >> 12]
    return (words[:, None] ^ patterns[syndrome]) >> 11


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: each fingerprint's intact-segment and codeword-index pairs."""
    rows, keys = [], []
    offsets = np.cumsum((0, *SEGMENT_BITS))
    segments = [
        (fingerprints >> np.uint64(o) & np.uint64((1 << n) - 1)).astype(np.int64)
        for o, n in zip(offsets, SEGMENT_BITS)
    ]
    for i in range(3):
        indices = codeword_indices(segments[(i + 1) % 3])
        key = (np.int64(i) << 34) | (segments[i][:, None] << 12) | indices
        wanted = np.ones(indices.shape, bool)
        wanted[:, 1:] = indices[:, 1:] != indices[:, :1]  # a single codeword stands there six times
        rows.append(np.nonzero(wanted)[0])
        keys.append(key[wanted])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = bucket_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(prints[rows]), pa.array(keys)], ["print", "key"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (print, near) that connect distinct fingerprints at most ``max_bits`` apart.

    Not every such pair is listed: in a list of fingerprints that are all near each
    other, each is linked to the smallest, which connects the same groups.
    """
    if not 1 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 1 or {MAX_BITS}")
    keys = written(prints.select("print").mapInArrow(_keyed, "print bigint, key bigint"), "keys")
    shared = written(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    met = written(keys.join(shared, "key"), "met")
    few = met.where(F.col("n") <= COMPARED).select("key", "print")
    pairs = few.join(few.withColumnRenamed("print", "near"), "key").where("near < print").select("print", "near")
    lists = (
        met.where(F.col("n") > COMPARED)
        .withColumn("flip", F.explode(_flips(F.shiftright("key", 34))))
        .groupBy("key", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.collect_set("print").alias("members"))
        .where(F.size("members") > 1)
    )
    if max_bits == 1:  # members are one bit from the middle, and two from each other
        lists = lists.where(F.array_contains("members", F.col("middle")))
        centre = F.col("middle")
    else:
        centre = F.array_min("members")
    links = pairs.unionByName(lists.select(F.explode("members").alias("print"), centre.alias("near")))
    return links.where(F.bit_count(F.col("print").bitwiseXOR(F.col("near"))).between(1, max_bits)).distinct()


def _flips(intact: Column) -> Column:
    """Zero and every single bit outside the intact segment."""
    offsets = np.cumsum((0, *SEGMENT_BITS))
    choices = []
    for first, end in zip(offsets, offsets[1:]):
        bits = [0, *(1 << i if i < 63 else -(1 << 63) for i in range(64) if not first <= i < end)]
        choices.append(F.array(*[F.lit(bit).cast("bigint") for bit in bits]))
    return F.when(intact == 0, choices[0]).when(intact == 1, choices[1]).otherwise(choices[2])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``,
    the smallest ``doc_id`` that links reach from the document, itself included. Text is
    lower-cased (A-Z) and cut into words at ASCII white space. A text of fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint zero and is
    linked like any other. Rows are kept as they come, repeated ones too. A group that has
    no ``doc_id`` at all gets a null ``component_id``. Other columns of ``docs`` are ignored.
    """
    prints = docs.select("doc_id", _fingerprint_column(shingle_words)(text_bytes()).alias("print"))
    prints = written(prints, "fingerprints")
    first = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(link_fingerprints(first, max_bits), "print", "near")
    grouped = first.join(roots.withColumnRenamed("node", "print"), "print", "left")
    grouped = written(grouped.withColumn("root", F.coalesce("root", "print")), "grouped")
    lowest = written(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "lowest")
    named = written(grouped.join(lowest, "root").select("print", "component_id"), "named")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id of every near-duplicate group, columns unchanged.

    A row without a ``doc_id`` can't be told from its copies and stays.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    surplus = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(written(surplus, "surplus"), "doc_id", "left_anti").select(docs.columns)
