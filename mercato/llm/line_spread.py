"""Boilerplate lines: lines that appear on many different sites.

Each line hash gets a HyperLogLog sketch of the sites it appears on. Sketches merge, so
a line on billions of pages costs one sketch per task. Lines whose estimate lies so near
the threshold that the sketch could err are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import written

SITES = 10
SKETCH_LOG2 = 10  # 1,024 registers: a standard error of about 3 %
NEAR = 0.15  # estimates within five standard errors of the threshold are counted exactly
COPY_SHARE = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """A hash of the line without outer white space; null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def spread_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes of the lines on at least ``sites`` different sites, with ``n_sites``.

    ``n_sites`` is exact near the threshold and an estimate elsewhere. ``source`` is the site; a
    null one is no site. Blank lines are left out.
    """
    lines = docs.select("source", F.explode(_lines(F.col("text"))).alias("line"))
    lines = lines.select("source", _line_hash(F.col("line")).alias("line")).where("line is not null and source is not null")
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("source", F.lit(SKETCH_LOG2)).alias("sketch"))
    estimates = sketches.select("line", F.hll_sketch_estimate("sketch").alias("n_sites")).where(
        F.col("n_sites") >= sites * (1 - NEAR)
    )
    estimates = written(estimates, "estimates")
    unsure = estimates.where(F.col("n_sites") <= sites * (1 + NEAR)).select("line")
    exact = lines.join(unsure, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("n_sites"))
    sure = estimates.where(F.col("n_sites") > sites * (1 + NEAR))
    return sure.unionByName(exact.where(F.col("n_sites") >= sites))


def copied_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose whole text another document has too."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text"))
    texts = written(texts, "texts")
    repeated = texts.groupBy("text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(written(repeated.select("text"), "repeated"), "text", "left_semi").select("doc_id")


def remove_spread_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, all columns and rows kept.

    A line goes from every document that has it, whatever its outer white space. Only a document
    with more than half of its characters in such lines whose whole text other documents have too
    stays whole: it is a copy, of which near-duplicate removal keeps one. Null and empty texts, and
    rows without a ``doc_id``, stay as they are.
    """
    spread = written(spread_lines(docs, sites).select("line"), "spread")
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(_lines(F.col("text"))).alias("line"))
    hashes = lines.select("doc_id", _line_hash(F.col("line")).alias("line")).where("line is not null").distinct()
    found = hashes.join(spread, "line", "left_semi").withColumn("copied", F.lit(False))
    found = found.unionByName(copied_documents(docs).select("doc_id", F.lit(None).cast("bigint").alias("line"), F.lit(True).alias("copied")))
    found = found.groupBy("doc_id").agg(F.collect_list("line").alias("lines"), F.max("copied").alias("copied")).where(F.size("lines") > 0)
    mark = "spread"
    while mark in map(str.lower, docs.columns):
        mark += "_"
    found = written(found, "found").select(F.struct("doc_id", "lines", "copied").alias(mark))
    # Large inputs need a shuffle here; the hint gives small ones the same plan.
    rows = docs.join(found.hint("merge"), docs["doc_id"] == F.col(f"{mark}.doc_id"), "left")
    kept = F.filter(_lines(docs["text"]), lambda line: ~F.coalesce(F.array_contains(f"{mark}.lines", _line_hash(line)), F.lit(False)))
    kept_text = F.array_join(kept, "\n")
    copy = F.col(f"{mark}.copied") & (F.length(kept_text) < COPY_SHARE * F.length(docs["text"]))
    text = F.when(F.col(mark).isNotNull() & ~copy, kept_text).otherwise(docs["text"])
    return rows.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
