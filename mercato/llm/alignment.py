"""Which tokens of two tokenizers stand for the same text.

Neither vocabulary has tokens that hold a space or a line end after other text, which
``TokenizerPair`` checks, so a text's ids are those of its parts between such places: about a word
each. Tokens of both end where a part ends, so no group of tokens reaches beyond it. Few parts are
new, so each is encoded and aligned once and remembered.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mercato.llm.staging import written
from mercato.llm.token_counts import byte_pieces

PARTS = 400_000  # parts that a worker remembers, about 150 MB
TOGETHER = 200  # documents aligned at once
PAIRS = 4_000_000  # pairs of ids that tasks hold at once, about 70 MB

_PART = re.compile(r"[ \n]\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+")
_INSIDE = re.compile(rb"[^ ] |.\n|\n.", re.DOTALL)


class TokenizerPair:
    """A byte-level tokenizer (``a``, from its JSON) and a piece tokenizer (``b``, from its model).

    ``a`` encodes a text with a space before it; ``b`` adds that space itself. The strings of
    special tokens are plain text.
    """

    def __init__(self, a_json: str, b_model: bytes):
        self.source = a_json, b_model
        self._load()

    def __getstate__(self) -> tuple[str, bytes]:
        return self.source

    def __setstate__(self, source: tuple[str, bytes]) -> None:
        self.source = source
        self._load()

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the work already
        a_json, b_model = self.source
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        ids = json.loads(a_json)["model"]["vocab"].values()
        self.a_bytes = [b""] * (max(ids) + 1)
        for i, piece in zip(ids, byte_pieces(a_json, word_end="\0")):
            self.a_bytes[i] = piece
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        if any(_INSIDE.search(piece) for piece in self.b_bytes):
            raise ValueError("a piece of the model goes on after a space or a line end")
        self.a_length, self.b_length = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.link = "I" if len(self.a_bytes) * len(self.b_bytes) < 1 << 32 else "Q"
        self.before = self.b.encode(".")
        # Tokens of ``a`` plus 2^32 times those of ``b``, the groups as text, and the links; None if a tokenizer changes the part.
        self.parts: dict[str, tuple[int, str, bytes] | None] = {}
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in ids], object)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """For each text the number of ids of both tokenizers, the groups as text and the links."""
        cut = [_PART.findall(" " + text) if text else [] for text in texts]
        if len(self.parts) >= PARTS:
            self.parts.clear()
        self._learn(list(set().union(*cut) - self.parts.keys()))
        out = []
        for parts in cut:
            known = list(map(self.parts.__getitem__, parts))
            if None in known:
                known = []
            n_b, n_a = divmod(sum([k[0] for k in known]), 1 << 32)
            out.append((n_a, n_b, "".join([k[1] for k in known])[:-1], b"".join([k[2] for k in known])))
        return out

    def _learn(self, parts: list[str]) -> None:
        """Encode and remember parts that are not known yet."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        b_ids = [ids[len(self.before) :] for ids in self.b.encode(["." + part for part in parts], num_threads=1)]
        a_text, b_text = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        a_whole, b_whole = (b"".join(map(text, chain.from_iterable(ids))) for text, ids in ((a_text, a_ids), (b_text, b_ids)))
        encoded = list(zip(parts, a_ids, b_ids))
        if not a_whole == b_whole == "".join(parts).encode():
            self.parts.update(dict.fromkeys(parts))
            encoded = [(part, a, b) for part, a, b in encoded if b"".join(map(a_text, a)) == b"".join(map(b_text, b)) == part.encode()]
        if encoded:
            self._align_new(*zip(*encoded))

    def _align_new(self, parts: tuple[str, ...], a_ids: tuple[list[int], ...], b_ids: tuple[list[int], ...]) -> None:
        """Remember the groups of each part, as text, and its links."""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        # Between two neighbouring ends, one token of each side covers the text.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        links = a[np.searchsorted(a_ends, ends)].astype(self.link) * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)].astype(self.link)
        links = links.astype(self.link).tobytes()
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_before, b_before = np.searchsorted(a_ends, shared, "right"), np.append(0, np.searchsorted(b_ends, shared, "right"))
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + b_before[a_group]] = self.names[a, np.where(a_ends == shared[a_group], 1, 0)]
        names[np.arange(len(b)) + a_before[b_group]] = self.names[b, np.where(b_ends == shared[b_group], 2, 0)]
        text = "".join(names.tolist())
        past = a_ends[np.cumsum(list(map(len, a_ids))) - 1]
        link_past = (np.searchsorted(ends, past, "right") * array(self.link).itemsize).tolist()
        lengths = np.append(0, np.cumsum(np.fromiter(map(len, names), np.int64, len(names))))
        group = np.searchsorted(shared, past)
        text_past = lengths[a_before[group] + b_before[group + 1]].tolist()
        tokens = [len(x) + (len(y) << 32) for x, y in zip(a_ids, b_ids)]
        for part, n, t, u, i, j in zip(parts, tokens, [0, *text_past], text_past, [0, *link_past], link_past):
            self.parts[part] = n, text[t:u], links[i:j]


def align_tokens(docs: DataFrame, pair: Broadcast) -> DataFrame:
    """Every document's tokens in the smallest groups that stand for the same bytes.

    ``pair`` is a broadcast ``TokenizerPair``. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of both),
    ``n_groups``, ``n_links`` (pairs of tokens that share a byte), ``groups`` (ids, as in
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (packed pairs of ids). A null or empty text has no tokens, and
    neither has one that a tokenizer changes. Repeated rows are all kept; other columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = pair.value
        gc.freeze()  # or the collector would walk through the vocabularies again and again
        gc.set_threshold(100_000, 50, 100)
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                n_a, n_b, groups, links = zip(*tokenizers.align(part.column(1).to_pylist()))
                n_groups = [g.count("|") for g in groups]
                n_links = [len(x) // array(tokenizers.link).itemsize for x in links]
                counts = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, n_links)]
                columns = [part.column(0), *counts, pa.array(groups, pa.string()), pa.array(links, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame, pair: Broadcast) -> DataFrame:
    """How many links of all documents join two ids: ``link``, ``n``, and whether it is the most for its ``b`` id."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), pair.value.link), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n)], ["link", "n"])

    total = aligned.select("links").mapInArrow(counts, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("link") % len(pair.value.b_bytes))
    return total.withColumn("best", F.col("n") == F.max("n").over(same_b))


def with_pair_counts(aligned: DataFrame, pair: Broadcast, pairs: int = PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is how many links of all documents join the same two ids. ``count_sum`` adds up the
    counts of a document's links; ``n_best`` counts the links with the highest count for their ``b`` id.
    Tasks hold at most about ``pairs`` pairs of ids at once; beyond that the documents are read again.
    """
    aligned = written(aligned, "aligned")
    counts = written(pair_counts(aligned, pair), "pairs")
    others = [c for c in aligned.columns if c != "links"]
    out = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    shares = -(-counts.count() // pairs)
    for share in range(shares):
        table = counts.where(F.col("link") % shares == share).orderBy("link").toArrow()
        known = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("link", "n", "best")])
        found = F.arrow_udf(_lookup(known, pair), "struct<n_best:bigint,count_sum:bigint>")
        out = out.withColumn("found", found("links"))
        out = out.withColumns({c: F.col(c) + F.col("found")[c] for c in ("n_best", "count_sum")}).drop("found")
        if share < shares - 1:
            out = written(out, "counted")
    return out.select(*others, "n_best", "count_sum")


def _lookup(known: Broadcast, pair: Broadcast):
    def lookup(links: pa.Array) -> pa.Array:
        link, n, best = known.value
        sums = []
        for own in links:
            own = np.frombuffer(own.as_py(), pair.value.link)
            at = np.searchsorted(link, own)
            at[at == len(link)] = 0
            at = at[link[at] == own]
            sums.append((np.count_nonzero(best[at]), n[at].sum()))
        columns = [pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum"])

    return lookup
