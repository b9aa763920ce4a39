"""Repeated passages: words inside a run of words that an earlier document has too.

Runs of 12 words are the nodes of a De Bruijn graph, and each window of 13 words is an edge from
its first 12 words to its last 12. A passage that several documents share is a path of edges.

1. Most edges occur once. To pass over them, each window is represented by its anchor, the shorter
   word run in it with the smallest hash. Neighbouring windows mostly share one, and equal windows
   always do. Only windows whose anchor occurs in several documents enter the graph. Copies of
   a whole document are found in the same step and go at once.
2. A node branches if what stands before or after it is not the same everywhere. Between two
   branching nodes a path has no way in or out, so every document that has one of its edges has
   all of them. Each such path is compacted to one row per document: its two end nodes, its length,
   a second hash over all nodes on it, and its place.
3. Paths are grouped, and the first document and place of each is its source. Joined back, a path
   goes from every document after the source's.

Edges that meet in one batch of documents are settled there, and only the first document's go on. So
a passage in every third document reaches the graph once per batch, not once per document, and
its nodes are spread over all tasks. This moves no path's ends: where a document's edges
stop being settled, it parts from the earlier one, and the node branches. A node that branches within
a batch, such as the end of a common passage, sends two rows to be compared with other batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.staging import text_bytes, written

WINDOW_WORDS = 13
ANCHOR_WORDS = 6

_ANCHORS = "key bigint, proof int, doc_id bigint, place int, settled boolean"
_NODES = "node bigint, spread int, beside bigint, proof bigint, doc_id bigint, version int, place int, state int"
_INNER, _FIRST, _LAST, _BRANCH = 0, -1, -2, -3  # states of a node in a run of edges; a positive state is a settled run's length
_PATH = ["head", "tail", "edges", "proof"]
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _FACTORS[1]
    return values ^ values >> np.uint64(29)


def run_hashes(words: np.ndarray, n: int, factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """A hash for every run of ``n`` words, from the words' hashes."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * factor + words[i : i + count]
    return _mixed(out)


def anchors(words: np.ndarray, window_words: int, anchor_words: int) -> np.ndarray:
    """For every window, where its anchor starts."""
    runs = run_hashes(words, anchor_words)
    width = window_words - anchor_words + 1
    if len(runs) < width:
        return np.empty(0, np.int64)
    return sliding_window_view(runs, width).argmin(axis=1) + np.arange(len(runs) - width + 1)


def _word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _later(key: np.ndarray, proof: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key and proof a smaller document of the batch has, and rows whose key several documents have."""
    order = np.lexsort((doc, key))
    sorted_key = key[order]
    starts = np.flatnonzero(np.r_[True, sorted_key[1:] != sorted_key[:-1]])[: len(key)]
    first = np.repeat(order[starts], np.diff(np.r_[starts, len(key)]))
    later = (doc[order] != doc[first]) & (proof[order] == proof[first])
    shared = np.zeros(len(key), bool)
    shared[first[later]] = True  # marks the first row of each such key
    out = np.empty((2, len(key)), bool)
    out[0, order], out[1, order] = later, shared[first]
    return out[0], out[1]


def _own_keys(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Keys that spread settled rows over all tasks."""
    return _mixed(doc.astype(np.uint64) * _FACTORS[0] + place.astype(np.uint64))


def _joined(parts: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in schema.split(", ")])


def _anchor_rows(window_words: int, anchor_words: int):
    """Each document's anchors, and a row for the whole document, whose place is its version."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, proofs, docs, places = [], [], [], []
            for doc_id, text, version in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = _word_hashes(text.as_py())
                if len(words) < window_words:
                    continue
                at = np.unique(anchors(words, window_words, anchor_words))
                whole = xxhash.xxh128_intdigest(words.tobytes())
                keys.append(np.r_[run_hashes(words, anchor_words)[at], np.uint64(whole >> 64)])
                proofs.append(np.r_[np.zeros(len(at), np.int32), np.int32(whole & 0x7FFFFFFF | 1)])
                places.append(np.r_[at, version].astype(np.int32))
                docs.append(np.full(len(at) + 1, doc_id, np.int64))
            key, proof = _joined(keys, np.uint64), _joined(proofs, np.int32)
            doc, place = _joined(docs, np.int64), _joined(places, np.int32)
            later, shared = _later(key, proof, doc)
            key = np.where(later, key ^ _own_keys(doc, place), key)
            yield _batch(_ANCHORS, key, proof, doc, place, later | shared & (place >= 0))

    return rows


def _node_rows(window_words: int, anchor_words: int):
    """The nodes on each document's unsettled edges, and its runs of settled ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, nodes = [], []
            for doc_id, text, version, shared in zip(
                batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3)
            ):
                words, marks = _word_hashes(text.as_py()), shared.values.to_numpy()
                marked = np.zeros(max(len(words), marks.max()) + 1, bool)
                marked[marks[marks >= 0]] = True
                is_edge = marked[anchors(words, window_words, anchor_words)]
                at = np.flatnonzero(is_edge)
                if not len(at):
                    continue
                node, second = (run_hashes(words, window_words - 1, factor) for factor in _FACTORS)
                around = np.r_[np.uint64(0), words, np.uint64(0)]
                beside = _mixed(around[: len(node)] * _FACTORS[0] + around[window_words : window_words + len(node)])
                on_edge = np.flatnonzero(np.r_[is_edge, False] | np.r_[False, is_edge])
                edges.append((_mixed(node[at] * _FACTORS[0] + node[at + 1]), second[at] ^ second[at + 1], np.full(len(at), doc_id), np.full(len(at), len(edges)), at))
                ids = np.full(len(on_edge), doc_id), np.full(len(on_edge), version, np.int32)
                nodes.append((node[on_edge], beside[on_edge], np.bitwise_xor.accumulate(second)[on_edge], *ids, on_edge))
            if edges:
                yield _settled([np.concatenate(c) for c in zip(*edges)], [np.concatenate(c) for c in zip(*nodes)])

    return rows


def _settled(edges: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a batch: runs of edges that an earlier document of it has, and the nodes of all other edges."""
    key, proof, doc, row, at = edges
    node, beside, path_proof, node_doc, version, place = nodes
    settled, _ = _later(key, proof, doc)
    # A run of n edges has n + 1 nodes, so an edge's first node lies one further on for every run before it.
    gap = np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]
    first_node = np.arange(len(at)) + np.cumsum(gap) - 1
    starts = gap | np.r_[True, settled[1:] != settled[:-1]]
    ends = np.r_[starts[1:], True]
    state = np.full(len(node), _INNER, np.int32)
    sent = np.zeros(len(node), bool)
    sent[first_node[~settled]] = sent[first_node[~settled] + 1] = True
    state[first_node[starts & ~settled]] = _FIRST
    state[first_node[ends & ~settled] + 1] = _LAST
    known = _known_branches(node, beside, sent)
    state[known & (state == _INNER)] = _BRANCH
    spread = np.where(known, (node_doc ^ place) % 2**30 + 1, 0).astype(np.int32)
    run = first_node[starts & settled]
    lengths = (np.flatnonzero(ends & settled) - np.flatnonzero(starts & settled) + 1).astype(np.int32)
    none = np.zeros(len(run), np.uint64)
    return _batch(
        _NODES,
        np.r_[node[sent], _own_keys(node_doc[run], place[run])],
        np.r_[spread[sent], np.zeros(len(run), np.int32)],
        np.r_[beside[sent], none],
        np.r_[path_proof[sent], none],
        np.r_[node_doc[sent], node_doc[run]],
        np.r_[version[sent], version[run]],
        np.r_[place[sent], place[run]].astype(np.int32),
        np.r_[state[sent], lengths],
    )


def _known_branches(node: np.ndarray, beside: np.ndarray, sent: np.ndarray) -> np.ndarray:
    """Rows of nodes that branch within the batch, without the two rows that show it to other batches."""
    order = np.flatnonzero(sent)
    order = order[np.lexsort((beside[order], node[order]))]
    starts = np.flatnonzero(np.r_[True, node[order][1:] != node[order][:-1]])[: len(order)]
    ends = np.r_[starts[1:], len(order)] - 1
    branches = np.repeat(beside[order[starts]] != beside[order[ends]], ends - starts + 1)
    branches[starts] = branches[ends] = False
    known = np.zeros(len(node), bool)
    known[order[branches]] = True
    return known


def _version() -> Column:
    """Tells apart rows that share a ``doc_id`` but not the text; always negative, unlike a place."""
    return F.hash("text").bitwiseOR(F.lit(-(2**31)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_bytes().alias("text"), _version().alias("version"))


def repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Where documents have windows that one with a smaller id has too.

    Returns ``doc_id``, ``version`` (of the text), ``place`` (of the first window) and ``edges`` (the
    number of windows from there on). A copy of a whole earlier document has ``edges`` null.
    """
    texts = _texts(docs.where("doc_id is not null"))
    same = Window.partitionBy("key", "proof")
    shared = texts.mapInArrow(_anchor_rows(window_words, anchor_words), _ANCHORS)
    shared = shared.withColumn("lowest", F.min("doc_id").over(same)).withColumn("highest", F.max("doc_id").over(same))
    shared = shared.where("settled or doc_id > lowest or (lowest < highest and place >= 0)")
    shared = written(shared.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "shared")
    copies = shared.select("doc_id", F.explode(F.filter("places", lambda p: p < 0)).alias("version"))

    rest = texts.join(shared, "doc_id").where(~F.array_contains("places", F.col("version")))
    nodes = rest.select("doc_id", "text", "version", "places").mapInArrow(_node_rows(window_words, anchor_words), _NODES)
    node = Window.partitionBy("node", "spread")
    nodes = nodes.withColumn("branches", F.min("beside").over(node) != F.max("beside").over(node))
    ends = written(nodes.where(f"branches or state <> {_INNER}").drop("branches", "beside", "spread"), "path_ends")

    following = Window.partitionBy("doc_id", "version").orderBy("place")
    paths = ends.where(f"state <= {_INNER}").select(
        "doc_id", "version", "place", "state",
        F.col("node").alias("head"),
        F.lead("node").over(following).alias("tail"),
        (F.lead("place").over(following) - F.col("place")).alias("edges"),
        F.col("proof").bitwiseXOR(F.lead("proof").over(following)).alias("proof"),
    )
    paths = written(paths.where(f"state <> {_LAST}").drop("state"), "paths")
    sources = paths.groupBy(*_PATH).agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    later = paths.join(sources, _PATH).where("doc_id > source").select("doc_id", "version", "place", "edges")
    settled = ends.where(f"state > {_INNER}").select("doc_id", "version", "place", F.col("state").alias("edges"))
    whole = copies.select("doc_id", "version", F.lit(0).alias("place"), F.lit(None).cast("int").alias("edges"))
    return later.unionByName(settled).unionByName(whole)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """What is left of each document without the passages that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by one
    space) for every row. Words are cut at ASCII white space and compared as they are. A word goes
    if any window over it also starts in a document with a smaller ``doc_id``; all windows are
    judged on the input. A null text has no words. Rows without a ``doc_id`` lose nothing and are
    no one's source. Rows that share a ``doc_id`` are no source for each other, whether or not
    their texts are equal. Other columns are ignored.
    """

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def rest(texts: pa.Array, places: pa.Array, edges: pa.Array) -> pa.Array:
        rows = []
        for text, starts, lengths in zip(texts, places, edges):
            words = (text.as_py() or b"").split()
            gone = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                first = starts.values.to_numpy()
                np.add.at(gone, first, 1)
                np.add.at(gone, np.minimum(first + lengths.values.to_numpy() + window_words - 1, len(words)), -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = b" ".join(w for w, k in zip(words, keep) if k) if starts.is_valid else b" ".join(words)
            rows.append((len(words), len(words) - int(keep.sum()), kept.decode("utf-8", "replace")))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    whole = F.lit(2**30)  # longer than any text
    found = repeated_passages(docs, window_words, anchor_words).withColumn("passage", F.struct("place", F.coalesce("edges", whole).alias("edges")))
    found = written(found.groupBy("doc_id", "version").agg(F.collect_list("passage").alias("found")), "repeats")
    texts = _texts(docs).join(found, ["doc_id", "version"], "left")
    return texts.select("doc_id", rest("text", "found.place", "found.edges").alias("rest")).select("doc_id", "rest.*")
