"""Benchmark passages in documents, found by Wu-Manber search.

Every run of ``window_words`` words of a benchmark item is a pattern. Benchmarks are
small beside a corpus, but their size is not taken on trust: patterns go out in
blocks of bounded size, each searched for in every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import text_bytes, written
from mercato.llm.wu_manber import PatternSet

WINDOW_WORDS = 10
BLOCK_PATTERNS = 200_000  # at most about 100 MB of patterns and tables per block

# Lower-case letters for A-Z; white space for ASCII other than letters and digits.
_FOLDED = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)

_FOUND = "struct<n_words:bigint,spans:array<struct<first:int,past:int>>,items:array<string>>"
_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_FOLDED).split()


def _spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class PassageFinder:
    """Finds benchmark windows in a text; windows map to the ids of their items."""

    def __init__(self, windows: dict[bytes, set[str]]):
        self.windows = windows
        by_words: dict[int, list[bytes]] = {}
        for window in windows:  # short items apart, as the shortest pattern bounds the jumps
            by_words.setdefault(window.count(b" ") - 1, []).append(window)
        self.sets = [(n, PatternSet(patterns)) for n, patterns in by_words.items()]

    def find(self, text: bytes | None) -> dict:
        words = folded_words(text)
        spaced = _spaced(words)
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        for n, patterns in self.sets:
            word = at = 0
            for start, window in patterns.occurrences(spaced):
                word += spaced.count(b" ", at, start)
                at = start
                hits.append((word, word + n))
                items |= self.windows[window]
        spans: list[dict] = []
        for first, past in sorted(hits):
            if spans and first <= spans[-1]["past"]:
                spans[-1]["past"] = max(past, spans[-1]["past"])
            else:
                spans.append({"first": first, "past": past})
        return {"n_words": len(words), "spans": spans, "items": sorted(items)}


def _finders(benchmark: DataFrame, window_words: int, block_patterns: int) -> Iterator[PassageFinder]:
    """The benchmark's windows in blocks; one empty block if there are none."""
    windows: dict[bytes, set[str]] = {}
    any_block = False
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), text_bytes().alias("text"))
    for row in rows.toLocalIterator():
        words = folded_words(row.text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            items = windows.setdefault(_spaced(words[i : i + window_words]), set())
            if row.item is not None:
                items.add(row.item)
            if len(windows) >= block_patterns:
                yield PassageFinder(windows)
                windows, any_block = {}, True
    if windows or not any_block:
        yield PassageFinder(windows)


def _found_column(finder: Broadcast):
    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        find = finder.value.find
        return pa.array([find(t.as_py()) for t in texts], _FOUND_TYPE)

    return found.asNondeterministic()  # keeps Spark from running the search once more for a filter


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_patterns: int = BLOCK_PATTERNS,
) -> DataFrame:
    """What each document shares with the benchmark.

    Returns one row per ``doc_id``: ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``spans`` (word positions, end exclusive; spans of different pattern blocks may
    overlap) and ``items`` (sorted ids, as strings, of the items with occurring windows). An item
    of fewer words than a window is one window. A null or empty text has no words and no hits.
    An item without an id still counts for ``n_hit``. Rows that repeat a ``doc_id`` are reported
    together: the most words of one of them, and the hits of all. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", text_bytes().alias("text"))
    parts = [
        texts.select("doc_id", _found_column(context.broadcast(finder))("text").alias("found"))
        for finder in _finders(benchmark, window_words, block_patterns)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    merged = found.groupBy("doc_id").agg(
        F.max("found.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("found.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found.items")))).alias("items"),
    )
    positions = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["past"] - 1)))
    n_hit = F.size(F.array_distinct(positions)).cast("bigint")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, columns unchanged.

    Rows without a ``doc_id`` can't be told apart and stay.
    """
    hit = benchmark_passages(docs, benchmark, window_words).where("n_hit > 0").select("doc_id")
    return docs.join(written(hit, "contaminated"), "doc_id", "left_anti").select(docs.columns)
