"""Token counts by greedy longest match, in time linear in a word's length.

The vocabulary forms a trie. A node that no longer matches falls back along its
failure link: the longest pieces that cover its string are taken off, and the rest is
again a node. How many pieces a link takes off is worked out once, with the trie, so
counting a word adds numbers and never builds a piece or reads a byte twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import text_bytes

WORD_END = b"\xff"  # no UTF-8 text holds this byte
CACHED_WORDS = 1_000_000
NO_LINK = -1


def byte_pieces(tokenizer_json: str, word_end: str = "</w>") -> list[bytes]:
    """A byte-level vocabulary's pieces as bytes, with ``WORD_END`` for its mark of a word's end.

    Such vocabularies write printable bytes as themselves and number the others from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = []
    for piece in json.loads(tokenizer_json)["model"]["vocab"]:
        ended = piece.endswith(word_end)
        pieces.append(bytes(to_byte[c] for c in piece.removesuffix(word_end)) + WORD_END * ended)
    return pieces


class PieceCounter:
    """Counts the pieces that greedy longest match cuts from a word."""

    def __init__(self, pieces: Iterable[bytes]):
        step: dict[int, int] = {}  # (node << 8 | byte) -> node; the root is 0
        order: list[tuple[int, int, int]] = []  # (parent, byte, node)
        whole: set[int] = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in step:
                    step[key] = len(step) + 1
                    order.append((node, byte, step[key]))
                node = step[key]
            if node:
                whole.add(node)
        depth = [0] * (len(step) + 1)
        for parent, _, node in order:
            depth[node] = depth[parent] + 1
        link, taken = [NO_LINK] * len(depth), [0] * len(depth)
        for parent, byte, node in sorted(order, key=lambda x: depth[x[2]]):
            if node in whole:
                link[node], taken[node] = 0, 1
                continue
            at, n = link[parent], taken[parent]
            while at != NO_LINK and at << 8 | byte not in step:
                n += taken[at]
                at = link[at]
            if at != NO_LINK:
                link[node], taken[node] = step[at << 8 | byte], n
        self.step, self.link, self.taken = step, link, taken

    def count(self, word: bytes) -> int:
        """Pieces of the word; a word that the vocabulary can't cover counts as one."""
        step, link, taken = self.step, self.link, self.taken
        node = n = 0
        for byte in word:
            while (key := node << 8 | byte) not in step:
                n += taken[node]
                node = link[node]
                if node == NO_LINK:
                    return 1
            node = step[key]
        while node > 0:
            n += taken[node]
            node = link[node]
        return n if node == 0 else 1


class WordCounts(dict):
    """Pieces per word, each counted when first seen."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.counter.count(word + WORD_END)
        return n


def token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Text is lower-cased (A-Z) and cut at ASCII white space; each word is cut on its own, and its
    last piece may only be one that ``pieces`` marks with ``WORD_END``. A null or empty text has
    no words. Rows are kept as they come, repeated ones too; other columns are ignored.
    """
    # A Python worker keeps the broadcast value, and with it the words it knows, from task to task.
    counts = docs.sparkSession.sparkContext.broadcast(WordCounts(PieceCounter(pieces)))

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        pieces_of = counts.value.__getitem__
        n_words, n_tokens = [], []
        for text in texts:
            words = (text.as_py() or b"").lower().split()
            n_words.append(len(words))
            n_tokens.append(sum(map(pieces_of, words)))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return docs.select("doc_id", counted(text_bytes()).alias("n")).select("doc_id", "n.n_words", "n.n_tokens")
