"""Text probabilities from a hidden Markov model.

Latent states produce word classes, and a class produces its words. The most common words are
classes of their own; all others are classed by their last letters, which say much about
language and grammar. The probabilities of all words in a state, an unknown one for each shared
class included, add up to one, so scores are true log probabilities.

Training is Baum-Welch: every pass computes expected counts over all training texts, each from
its first token to its last, in every partition, and Spark adds them up. A text is scored by the scaled forward
recursion over its whole length.

Words' counts stay in a table. The driver and the tasks hold only words that make up at least
one in ``FREQUENT_ONE_IN`` of all tokens, of which there can be no more than that number; the
others' counts reach the documents by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import text_bytes, written

STATES = 6
PASSES = 6
OWN_CLASSES = 1000
ENDING_CLASSES = 1024
ENDING_BYTES = 3
FREQUENT_ONE_IN = 200_000
TOKENS_AT_ONCE = 1_000_000  # of training texts that go in step; a longer text goes alone
END = b""  # the token after a text's last word; no word is empty
COUNTED_WORDS = 500_000  # words a task counts before it hands them on


def tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def ending_class(word: bytes) -> int:
    return crc32(word[-ENDING_BYTES:]) % ENDING_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        columns = [pa.array(list(seen), pa.binary()), pa.array(map(ending_class, seen), pa.int32()), pa.array(seen.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    for batch in batches:
        for text in batch.column(0):
            seen.update(tokens(text.as_py()))
            if len(seen) > COUNTED_WORDS:
                yield rows()
                seen.clear()
    yield rows()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; ``ending`` is the word's class unless it has its own."""
    counted = texts.select(text_bytes().alias("text")).mapInArrow(_count_words, "word binary, ending int, n bigint")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary(dict):
    """Frequent words' numbers; any other word gives -1 minus its ending class."""

    def __missing__(self, word: bytes) -> int:
        return -1 - ending_class(word)


@dataclass
class WordModel:
    """What tasks need to know of the words: totals, frequent words and shared classes."""

    n_tokens: int
    n_distinct: int
    numbers: Vocabulary
    class_of: np.ndarray  # of frequent words
    base_log: np.ndarray  # log10 of the add-one probability of frequent words
    inside_log: np.ndarray  # log10 of the probability within the class
    shared_total: np.ndarray  # per shared class, the tokens and distinct words plus one

    @classmethod
    def of(cls, counts: DataFrame) -> WordModel:
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
        n, v = total.n or 0, total.v
        rows = counts.where((F.col("n") * FREQUENT_ONE_IN >= n) | (F.col("word") == END)).collect()
        rows.sort(key=lambda r: (r.word != END, -r.n, r.word))
        shared = np.ones(ENDING_CLASSES)
        for row in counts.groupBy("ending").agg((F.sum("n") + F.count("*")).alias("n")).collect():
            shared[row.ending] += row.n
        for row in rows[:OWN_CLASSES]:
            shared[row.ending] -= row.n + 1
        own = np.arange(len(rows)) < OWN_CLASSES
        endings = np.array([r.ending for r in rows], np.int64)
        seen = np.array([r.n for r in rows], float)
        return cls(
            n, v,
            Vocabulary((bytes(r.word), i) for i, r in enumerate(rows)),
            np.where(own, np.arange(len(rows)), OWN_CLASSES + endings),
            np.log10((seen + 1) / (n + v + 1)),
            np.where(own, 0.0, np.log10((seen + 1) / shared[endings])),
            shared,
        )

    def encode(self, text: bytes | None) -> tuple[bytes, int, int, float, float, list[bytes]]:
        """Classes of a text's tokens, how many there are, and the sums as far as they are known."""
        words = tokens(text)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        frequent = numbers >= 0
        classes = OWN_CLASSES - 1 - numbers
        known = numbers[frequent]
        classes[frequent] = self.class_of[known]
        rare = [words[i] for i in np.flatnonzero(~frequent)]
        # A rare word's probability has its count above, which the join brings, and these totals below.
        base = self.base_log[known].sum() - len(rare) * np.log10(self.n_tokens + self.n_distinct + 1)
        inside = self.inside_log[known].sum() - np.log10(self.shared_total[-1 - numbers[~frequent]]).sum()
        return classes.astype("<i2").tobytes(), len(words), len(known), base, inside, rare


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first_guess(cls, states: int, classes: int) -> HiddenMarkovModel:
        rng = np.random.default_rng(states)
        move = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(move, 0.9)
        return cls.normalised(np.ones(states), move, rng.uniform(0.5, 1.5, (states, classes)))

    @classmethod
    def normalised(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
        emit = emit / emit.sum(axis=1, keepdims=True)
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit)

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of whole class sequences, none empty, all in step: the longest first, so that the rest end early."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        begins = np.cumsum(lengths) - lengths
        emit = np.ascontiguousarray(self.emit.T)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        state = np.tile(self.start, (len(texts), 1))
        logs = np.zeros(len(texts))
        for t, n in enumerate(active):
            state = (state[:n] @ self.move if t else state[:n]) * emit[flat[begins[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = logs
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over whole class sequences, none empty: starts, transitions and emissions.

        All texts go in step, the longest first, so those that go on at a step are the first ones.
        """
        texts = sorted(texts, key=len, reverse=True)
        lengths = np.array([len(t) for t in texts])
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        ends = np.cumsum(active)
        begins = ends - active
        # Tokens by step, and by text within a step.
        seen = np.empty(ends[-1], np.int64)
        for i, text in enumerate(texts):
            seen[begins[: len(text)] + i] = text
        states, classes = self.emit.shape
        ahead = self.emit[:, seen]
        forward = np.empty_like(ahead)
        scales = np.empty(len(seen))
        steps = list(zip(begins.tolist(), ends.tolist()))
        into, back = np.ascontiguousarray(self.move.T), self.move
        state = np.repeat(self.start[:, None], len(texts), axis=1)
        for t, (a, b) in enumerate(steps):
            state = (into @ state[:, : b - a] if t else state) * ahead[:, a:b]
            scale = state.sum(axis=0)
            state /= scale
            forward[:, a:b] = state
            scales[a:b] = scale
        ahead /= scales
        move = np.zeros_like(self.move)
        for (c, _), (a, b) in zip(steps[-2::-1], steps[:0:-1]):
            move += forward[:, c : c + b - a] @ ahead[:, a:b].T
            backward = back @ ahead[:, a:b]
            forward[:, c : c + b - a] *= backward  # now the posterior
            ahead[:, c : c + b - a] *= backward
        emitted = np.stack([np.bincount(seen, of_state, classes) for of_state in forward])
        return forward[:, : len(texts)].sum(axis=1), move * self.move, emitted


def _in_groups(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts of like length together, up to ``TOKENS_AT_ONCE`` in a group."""
    group, size = [], 0
    for text in sorted(texts, key=len, reverse=True):
        if group and size + len(text) > TOKENS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _classes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(c.as_py(), "<i2").astype(np.int64) for c in column]


def train(coded: DataFrame, states: int = STATES, passes: int = PASSES) -> HiddenMarkovModel:
    """Baum-Welch over all rows' ``classes``. Without rows the first guess stays."""
    classes = OWN_CLASSES + ENDING_CLASSES
    model = HiddenMarkovModel.first_guess(states, classes)
    sizes = [states, states * states, states * classes]
    for _ in range(passes):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(sizes))
            for batch in batches:
                for texts in _in_groups(_classes(batch.column(0))):
                    total += np.concatenate([f.ravel() for f in shared.value.expected_counts(texts)])
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

        counts = coded.select("classes").mapInArrow(count, "slot bigint, n double").groupBy("slot").agg(F.sum("n").alias("n"))
        total = np.full(sum(sizes), 0.01)  # nothing becomes impossible
        for row in counts.collect():
            total[row.slot] += row.n
        start, move, emit = np.split(total, np.cumsum(sizes)[:2])
        model = HiddenMarkovModel.normalised(start, move.reshape(states, -1), emit.reshape(states, -1))
    return model


def score_texts(docs: DataFrame, training: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Log probabilities of all texts, learned from the rows where ``training`` holds.

    Returns per ``doc_id``: ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added) and ``score`` (the model's).
    Text is lower-cased (A-Z) and cut at ASCII white space, and an end token follows. A null text has
    the end token alone. Rows that repeat a ``doc_id``, or have none, are summed up in one row.
    Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    counts = written(word_counts(docs.where(training)), "word_counts")
    words = WordModel.of(counts)
    shared = context.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = zip(*(shared.value.encode(t.as_py()) for t in part.column(2)))
                columns = [part.column(0), part.column(1), *(pa.array(c, k) for c, k in zip(found, kinds))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "training", "classes", "n_tokens", "n_known", "base", "inside", "rare"]
    schema = "doc_id bigint, training boolean, classes binary, n_tokens bigint, n_known bigint, base double, inside double, rare array<binary>"
    coded = docs.select("doc_id", training.alias("training"), text_bytes().alias("text")).mapInArrow(encode, schema)
    coded = written(coded, "coded")
    model = context.broadcast(train(coded.where("training"), states, passes))

    @F.arrow_udf("double")
    def likelihood(classes: pa.Array) -> pa.Array:
        return pa.array(model.value.log10_likelihoods(_classes(classes)) if len(classes) else [], pa.float64())

    frequent = coded.select("doc_id", "n_tokens", "n_known", "base", (F.col("inside") + likelihood("classes")).alias("score"))
    rare = coded.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    seen = F.coalesce("n", F.lit(0))
    rare = rare.select(
        "doc_id",
        F.lit(0).cast("bigint").alias("n_tokens"),
        (seen > 0).cast("bigint").alias("n_known"),
        F.log10(seen + 1).alias("base"),
        F.log10(seen + 1).alias("score"),
    )
    sums = frequent.unionByName(rare).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(words.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), "score",
    )
