"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit says from a
text's letter trigrams on which side of that bit its language lies. Its answer is
scaled so that the labelled texts of the two sides average +1 and -1; a text half in
one language and half in another comes out near 0. The nearest codeword, by the
classifiers' losses, names the language; where two codewords are about as near, the
text is marked ambiguous. A few wrong bits are thus corrected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.staging import text_bytes

UNDETERMINED = "und"
FEATURES = 1 << 13
SAMPLE_PER_LANGUAGE = 20_000  # distinct labelled texts per language that training expects to read
SHARPNESS = 6.0  # a text like the average of its language scores 0.998
CLEAR_LEAD = 1 / 3  # how far, per bit, the nearest codeword must be ahead of the next; 1 is the average

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    """Whether the text holds a letter of any script."""
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def trigrams(text: bytes) -> np.ndarray:
    """Hashed trigrams of the text's letters, words set apart by one space."""
    letters = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(19)


def codewords(n: int) -> np.ndarray:
    """A matrix of +1 and -1 with one row per language and one column per bit.

    Up to six languages have every possible split as a bit. More have random splits, of
    which the set with the largest least distance between languages is taken.
    """
    if n <= 6:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)

    def least_distance(code: np.ndarray) -> int:
        agree = code @ code.T
        return -int((agree - 2 * code.shape[1] * np.eye(n, dtype=int)).max())

    rng = np.random.default_rng(n)
    bits = int(np.ceil(10 * np.log2(n)))
    return max((rng.choice([-1, 1], (n, bits)) for _ in range(50)), key=least_distance)


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit the log odds of every hashed trigram.

    ``middle`` and ``reach`` give, per bit, the point between the mean log odds of its two sides and
    the distance from there to either.
    """

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    middle: np.ndarray
    reach: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 and whether it is ambiguous; ``und`` and 0 without letters or languages."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        grams = trigrams(text)
        counts = np.bincount(grams, minlength=FEATURES) if len(grams) > FEATURES else None
        total = counts @ self.odds if counts is not None else self.odds[grams].sum(axis=0)
        return self.decode(total / max(len(grams), 1))

    def decode(self, mean_odds: np.ndarray) -> tuple[str, float, bool]:
        """The language of the nearest codeword, and how clearly it leads."""
        margins = np.clip((mean_odds - self.middle) / self.reach, -1, 1)
        losses = np.logaddexp(0, -self.code * margins).sum(axis=1)
        best = int(losses.argmin())
        if len(losses) == 1:
            return self.languages[best], 1.0, False
        apart = (self.code != self.code[best]).sum(axis=1)
        lead = min((losses[i] - losses[best]) / apart[i] for i in range(len(losses)) if i != best)
        return self.languages[best], float(1 / (1 + np.exp(-SHARPNESS * lead))), bool(lead < CLEAR_LEAD)


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on rows with ``text`` and ``lang``; rows that lack either are left out.

    A text counts once per language, however many copies it has. Languages with more texts than
    ``sample_per_language`` are sampled to about that many, by a hash of the text, so a rerun reads
    the same ones. What reaches the driver is a count per
    language and hashed trigram. An empty table gives a model that answers ``und``.
    """
    rows = labelled.select("lang", text_bytes().alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r.lang: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], *[np.empty((0, 0))] * 4)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / sizes[lang]))])
    sample = rows.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    sample = sample.dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = seen.setdefault(lang, np.zeros(FEATURES, np.int64))
                np.add.at(counts, trigrams(text.as_py()), 1)
        for lang, counts in seen.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(counts[found])], ["lang", "gram", "n"])

    totals = np.zeros((len(languages), FEATURES))
    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint")
    for row in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        totals[languages.index(row.lang), row.gram] = row.n
    code = codewords(len(languages))
    shares = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)  # each language weighs the same
    sides = [(_mean(shares[bit > 0]), _mean(shares[bit < 0])) for bit in code.T]
    odds = [np.log(one / other) for one, other in sides]
    means = np.array([(one @ o, other @ o) for (one, other), o in zip(sides, odds)])
    reach = np.maximum(means[:, 0] - means[:, 1], 1e-9) / 2
    return LanguageModel(languages, code, np.stack(odds, axis=1), means.mean(axis=1), reach)


def _mean(shares: np.ndarray) -> np.ndarray:
    return shares.mean(axis=0) if len(shares) else np.full(FEATURES, 1 / FEATURES)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every row of ``docs``.

    Only the text is read. A null text or one without letters is ``und`` with score 0 and not
    ambiguous. Rows are kept as they come, repeated ones too.
    """
    predicted = docs.select("doc_id", _language_column(docs, model)(text_bytes()).alias("found"))
    return predicted.select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts that are ``und`` or ambiguous, columns unchanged."""
    found = _language_column(docs, model)(text_bytes())
    return docs.where((found["lang_pred"] != UNDETERMINED) & ~found["ambiguous"])


def _language_column(docs: DataFrame, model: LanguageModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
    def language(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        names, scores, unsure = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())], ["lang_pred", "score", "ambiguous"])

    return language
