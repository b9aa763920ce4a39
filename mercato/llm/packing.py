"""Packing documents into training sequences of several permitted lengths.

Documents go to groups by a hash of their id, and each group is packed on its own:
longest pieces first, each into the open sequence with the least room that it fits.
Where none has room, a new sequence opens with the length that costs least per token
it can expect to hold. At the end every sequence shrinks to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import written
from mercato.sources.sinks import write_parquet

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
ATTENTION_SPAN = 16_384  # a sequence of this length costs twice as much per token as a very short one
GROUP_PIECES = 500_000  # pieces packed together in one task's memory
GROUP_TOKENS = 1 << 23  # tokens packed together in one task's memory, where their ids are moved too: 32 MB

_PACKED = "doc_id bigint, first bigint, n_tokens bigint, sequence_id bigint, position bigint, sequence_length bigint"
_NAMES = [column.split()[0] for column in _PACKED.split(", ")]


def best_fit(pieces: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given in descending order, none longer than the longest permitted length.

    Returns each piece's sequence and position, and each sequence's final length.
    """
    lengths = sorted(lengths)
    costs = [n + n * n / ATTENTION_SPAN for n in lengths]
    ascending = list(pieces)[::-1]
    below = np.concatenate([[0], np.cumsum(ascending)]).tolist()  # tokens of the n shortest pieces
    room: dict[int, list[int]] = {}  # free tokens -> open sequences
    rooms = 0  # bit n is set if some open sequence has n tokens free
    free_total = 0
    used: list[int] = []
    size: list[int] = []
    sequence_of, position = [], []
    for i, piece in enumerate(pieces):
        fitting = rooms >> piece
        if fitting:
            free = piece + (fitting & -fitting).bit_length() - 1
            sequence = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
            free_total -= free
        else:
            left = len(pieces) - i - 1

            def cost_per_token(k: int) -> float:
                gap = lengths[k] - piece
                shorter = below[min(left, bisect_left(ascending, gap + 1))]
                return costs[k] / (piece + min(gap, max(0, shorter - free_total)))

            free = lengths[min(range(bisect_left(lengths, piece), len(lengths)), key=cost_per_token)]
            sequence = len(used)
            used.append(0)
            size.append(free)
        sequence_of.append(sequence)
        position.append(used[sequence])
        used[sequence] += piece
        free -= piece
        if free:
            room.setdefault(free, []).append(sequence)
            rooms |= 1 << free
            free_total += free
    return sequence_of, position, [lengths[bisect_left(lengths, n)] for n in used]


def _longest_first(piece: tuple) -> tuple:
    doc_id, first, size, *_ = piece
    return -size, doc_id is None, doc_id or 0, first


def _pack_groups(lengths: Sequence[int]):
    longest = max(lengths)

    def packed(rows: list[tuple[int | None, int, int]], base: int) -> tuple[pa.RecordBatch, int]:
        rows.sort(key=_longest_first)
        doc_ids, firsts, sizes = zip(*rows)
        sequence, position, final = best_fit(sizes, lengths)
        columns = [doc_ids, firsts, sizes, [base + s for s in sequence], position, [final[s] for s in sequence]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _NAMES), len(final)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40  # sequence ids of different tasks differ
        rows: list[tuple[int | None, int, int]] = []
        for batch in batches:
            for doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
                for first in range(0, n, longest):
                    rows.append((doc_id, first, min(longest, n - first)))
                    if len(rows) >= GROUP_PIECES:
                        out, opened = packed(rows, base)
                        yield out
                        rows, base = [], base + opened
        if rows:
            yield packed(rows, base)[0]

    return pack


def pack_sequences(sizes: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place every token of every document in a sequence.

    ``sizes`` has ``doc_id`` and ``n_tokens``; other columns are ignored. Returns one row per
    piece: ``doc_id``, ``first`` (its first token's place in the document), ``n_tokens``,
    ``sequence_id``, ``position`` (its place in the sequence) and ``sequence_length``. A document
    longer than the longest permitted length is cut into pieces of that length and a rest. A
    document with no tokens, or with a null count, has no piece. Rows that repeat a ``doc_id``,
    or have none, are packed each on its own.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError("lengths must be positive")
    placed = sizes.where("n_tokens > 0").selectExpr("doc_id", "cast(n_tokens as bigint) as n_tokens")
    groups = placed.repartition("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens")
    return groups.mapInArrow(_pack_groups(tuple(lengths)), _PACKED)


def _fill_sequences(lengths: Sequence[int], group_tokens: int):
    longest = max(lengths)

    def filled(pieces: list[tuple[int | None, int, int, np.ndarray]], base: int) -> pa.RecordBatch:
        pieces.sort(key=_longest_first)
        sequence, position, final = best_fit([p[2] for p in pieces], lengths)
        doc_ids, firsts, sizes, ids = zip(*[pieces[i] for i in np.lexsort((position, sequence))])
        ends = np.append(0, np.cumsum(np.bincount(sequence)))
        places = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int64())) for c in (doc_ids, firsts, sizes)]
        ids_ends = np.append(0, np.cumsum(sizes))[ends]
        ids = pa.ListArray.from_arrays(pa.array(ids_ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        columns = [pa.array(np.arange(base, base + len(final))), pa.array(final, pa.int64()), *places, ids]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "sequence_length", "doc_ids", "firsts", "sizes", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40  # sequence ids of different tasks differ
        pieces: list[tuple[int | None, int, int, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.values.to_numpy()
                for first in range(0, len(ids), longest):
                    pieces.append((doc_id, first, min(longest, len(ids) - first), ids[first : first + longest]))
                waiting += len(ids)
                if waiting >= group_tokens:
                    out = filled(pieces, base)
                    pieces, waiting, base = [], 0, base + len(out)
                    for i in range(0, len(out), 256):
                        yield out.slice(i, 256)
        if pieces:
            yield filled(pieces, base)

    return fill


def training_sequences(
    encoded: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS, path: str | None = None, group_tokens: int = GROUP_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Pack token ids: the places of all pieces, as ``pack_sequences`` gives them, and the sequences themselves.

    ``encoded`` has ``doc_id`` and ``ids``. A sequence has ``sequence_id``, ``sequence_length``, and in the
    order of their places ``doc_ids``, ``firsts`` (each piece's place in its document), ``sizes`` (ids of
    each piece) and ``ids``, no more than its length. The sequences are written to ``path``, replacing what
    is there, or else to the shared folder. Documents are packed where they lie, about ``group_tokens`` ids
    at a time, so ids don't move between tasks. Rows that repeat a ``doc_id``, or have none, are packed
    each on its own.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError("lengths must be positive")
    rows = written(encoded.select("doc_id", "ids"), "ids").where(F.size("ids") > 0)
    schema = "sequence_id bigint, sequence_length bigint, doc_ids array<bigint>, firsts array<bigint>, sizes array<bigint>, ids array<int>"
    sequences = rows.selectExpr("cast(doc_id as bigint) as doc_id", "ids").mapInArrow(_fill_sequences(tuple(lengths), group_tokens), schema)
    if path:
        write_parquet(sequences, path)
        sequences = encoded.sparkSession.read.schema(schema).parquet(path)
    else:
        sequences = written(sequences, "sequences")
    before = F.transform("sizes", lambda _, i: F.aggregate(F.slice("sizes", 1, i), F.lit(0).cast("bigint"), lambda a, n: a + n))
    pieces = F.arrays_zip(F.col("doc_ids").alias("doc_id"), F.col("firsts").alias("first"), F.col("sizes").alias("n_tokens"), before.alias("position"))
    places = sequences.select("sequence_id", "sequence_length", F.inline(pieces))
    return places.select(*_NAMES), sequences
