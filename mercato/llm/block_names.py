"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. All blocks of all texts are sorted, by two hashes and
then by their bytes, and each gets its rank among the distinct ones as its name. Adjacent names
then form pairs, which are sorted and named in the same way, until one name is left for each text.
Neighbours in the order are compared byte by byte, so two texts share a name only if they are equal.

A block that a third of all rows share is spread over several tasks: rows are ranged by block
and row number, and a block that continues in the next range keeps its name there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.staging import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 4096
LEVEL_BITS = 56  # a name's rank; the level that gave it stands above


def _local_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank of each row's block within the task; only the task's first and last blocks are kept."""
    part, rank, last = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        block = batch.column("block")
        if not len(block):
            continue
        steps = np.zeros(len(block), np.int64)
        steps[0] = last is not None and block[0].as_py() != last
        steps[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(steps)
        edge = np.zeros(len(block), bool)
        edge[0] = last is None
        edge[-1] = True
        rank, last = int(ranks[-1]), block[-1].as_py()
        edges = pc.if_else(pa.array(edge), block, pa.scalar(None, block.type))
        parts = pa.array(np.full(len(block), part, np.int32))
        columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "block"]
        names = [name for name in batch.schema.names if name != "block"]
        yield pa.RecordBatch.from_arrays([*columns, edges, parts, pa.array(ranks)], [*names, "edge", "part", "rank"])


def named(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``name`` in place of ``block``: its rank, from 0, among the distinct blocks."""
    others = [c for c in blocks.columns if c != "block"]
    # The driver takes samples of the range keys, so they are short: two hashes of the block come first.
    keys = F.xxhash64("block"), F.xxhash64(F.lit(1), F.col("block"))
    ranged = blocks.select(*others, "block").repartitionByRange(*keys, "row", "place").sortWithinPartitions(*keys, "block")
    schema = blocks.select(*others).schema.add("edge", "binary").add("part", "integer").add("rank", "long")
    ranks = written(ranged.mapInArrow(_local_ranks, schema), "ranks")
    ends = ranks.where("edge is not null").groupBy("part")
    ends = ends.agg(F.min_by("edge", "rank").alias("first"), F.max_by("edge", "rank").alias("last"), F.max("rank").alias("rank"))
    ends = written(ends, "ends")
    # One short row per task of the sort, so these running values are small.
    order = Window.orderBy("part")
    earlier = ends.select("part", F.lag("part").over(order).alias("earlier"))
    lasts = ends.select(F.col("part").alias("earlier"), F.col("last").alias("earlier_last"))
    parts = ends.join(earlier, "part").join(lasts, "earlier", "left")
    parts = parts.select("part", "rank", F.coalesce(F.expr("first = earlier_last"), F.lit(False)).cast("bigint").alias("continued"))
    before = F.sum(F.expr("rank + 1 - continued")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", (F.coalesce(before, F.lit(0)) - F.col("continued")).alias("start"))
    return ranks.join(starts, "part").select(*others, (F.col("start") + F.col("rank")).alias("name"))


def _eight_bytes(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``facts`` and ``identity``, an integer that two rows share exactly if their ``body`` is equal.

    ``texts`` has ``row`` (unique), ``body`` (binary) and ``facts`` (a struct to carry along), none null.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("body") - 1, F.lit(0)), F.lit(block_bytes))
    cut = F.transform(starts, lambda at: F.substring(F.col("body"), at + 1, F.lit(block_bytes)))
    blocks = texts.select("row", "facts", F.size(starts).alias("n"), F.posexplode(cut).alias("place", "block"))
    names = named(blocks.withColumn("facts", F.when(F.col("place") == 0, F.col("facts"))))
    level, found = 0, None
    while True:
        names = written(names, "names")
        whole = names.where("n = 1").select("facts", (F.col("name") + F.lit(level << LEVEL_BITS)).alias("identity"))
        found = found.unionByName(whole) if found else whole
        rest = names.where("n > 1")
        if rest.isEmpty():
            return found
        # A name without a partner is paired with nothing, which no pair of names equals.
        left, right = (F.max(F.when(F.col("place") % 2 == side, _eight_bytes(F.col("name")))) for side in (0, 1))
        pair = F.concat(left, F.coalesce(right, F.lit(b""))).alias("block")
        half = F.floor(F.col("place") / 2).cast("int").alias("place")
        pairs = rest.groupBy("row", half, F.ceil(F.col("n") / 2).cast("int").alias("n")).agg(F.max("facts").alias("facts"), pair)
        names, level = named(pairs), level + 1


def exact_duplicates(docs: DataFrame, ignored: str = WHITE_SPACE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one of them stays.

    Returns ``doc_id``, ``keep_id`` (that of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared text) for every row. Texts are equal if they are identical
    once all ``ignored`` characters are deleted; a null text counts as empty. The row with the
    most characters in its original text stays, then the smallest ``doc_id``, and rows without
    one last. Of rows that repeat a ``doc_id`` too, exactly one stays. Other columns are ignored.
    """
    body = F.translate(F.coalesce("text", F.lit("")), ignored, "").cast("binary")
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), body.alias("body"))
    facts = F.struct("doc_id", "n_chars", "row", F.unhex(F.sha2("body", 256)).alias("sha256"))
    texts = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "body", facts.alias("facts"))
    rows = identities(texts, block_bytes).select("identity", "facts.*")
    best = F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = rows.groupBy("identity").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "identity").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
