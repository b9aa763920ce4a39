"""Quality rules: counts of a document's faults, and its distance from its language.

A language's reference is how its documents spread over character classes and over its most
common words. A document whose own histograms lie far from the reference, by Jensen-Shannon
distance, is not ordinary prose of that language. How far is too far for words follows from the
reference: less than the distance of a text with none of the common words, and less still for long
texts, whose shares vary less by chance. Short documents have too few words for such a judgement
and are left to the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.staging import written

SPACES = " \t\n\x0b\x0c\r"
COMMON_WORDS = 20
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
JUDGED_WORDS = 50
FARTHEST_CLASSES = 0.25
# Both are shares of the distance of a text that has none of the common words.
FARTHEST_WORDS = 0.95
FARTHEST_WORDS_LONG = 0.5  # for a text so long that chance plays no part

SYMBOLS = "#*$%&|<>"  # those that n_symbols counts
# Characters per class. White space is a class too, and all others, mostly small letters, are the rest.
CHARACTER_CLASSES = {
    "upper": "A-Z",
    "digit": "0-9",
    "stop": r".,;:!?'\"()\-",
    "symbol": SYMBOLS + r"@^~=+/\\_`{}\[\]",
}


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _total(values: Column, kind: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, x: total + x)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often lambdas in ``then`` read it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of five words that the text has twice or more."""
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW_WORDS))))
    docs = docs.withColumn("windows", hashes)
    # Only texts with a repeated window go on: equal hashes are brought side by side with their places.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    docs = docs.withColumn("placed", F.when(repeats, F.sort_array(placed)))

    def same(place: Column, h: Column) -> Column:
        return F.coalesce(F.get(F.col("placed"), place)["h"] == h, F.lit(False))

    found = F.filter("placed", lambda w, k: same(k - 1, w["h"]) | same(k + 1, w["h"]))
    docs = docs.withColumn("places", F.sort_array(F.transform(found, lambda w: w["i"])))
    covered = F.transform(
        "places",
        lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col("places"), k + 1) - p, F.lit(WINDOW_WORDS))),
    )
    n = F.coalesce(_total(covered, "int"), F.lit(0)).cast("bigint")
    return docs.withColumn("n_repeat_words", n).drop("windows", "placed", "places")


def _marks(text: Column) -> Column:
    """The text's characters of ``CHARACTER_CLASSES``: a small part of it, in which they are soon counted."""
    members = "".join(CHARACTER_CLASSES.values())
    return F.regexp_replace(text, f"[^{members}]+", "")


def _count(text: Column, members: str) -> Column:
    return F.coalesce(F.length(F.regexp_replace(text, f"[^{members}]+", "")), F.lit(0))


def _class_counts() -> dict[str, Column]:
    """Characters per class, from the columns ``marks``, ``chars`` and ``word_chars``."""
    counts = {name: _count(F.col("marks"), members) for name, members in CHARACTER_CLASSES.items()}
    counts["space"] = F.coalesce(F.col("chars") - F.col("word_chars"), F.lit(0))
    return {name: n.cast("double") for name, n in counts.items()}


def language_references(docs: DataFrame) -> DataFrame:
    """Per ``lang``: ``common`` words, their shares of all words, and the character classes' shares.

    Counts cover all documents. Common words have a letter: the bars of a table are no sign of a
    language. Rows without a language share a reference of their own.
    """
    texts = docs.select("lang", "text", _words(F.col("text")).alias("words")).select(
        F.col("lang").alias("ref_lang"),
        _marks(F.col("text")).alias("marks"),
        F.length("text").alias("chars"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("words").alias("n_words"),
    )
    counts = _class_counts()
    sums = [F.sum(n).alias(name) for name, n in counts.items()]
    classes = texts.groupBy("ref_lang").agg(F.sum("chars").alias("chars"), F.sum("n_words").alias("n_words"), *sums)
    class_shares = F.array(*[F.coalesce(F.try_divide(name, "chars"), F.lit(0.0)) for name in counts])
    words = docs.select("lang", F.explode(_words(F.lower("text"))).alias("word")).groupBy("lang", "word").count()
    words = written(words.where("count > 1"), "word_counts")
    first = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.where(F.col("word").rlike(r"\p{L}")).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    return classes.join(top, classes["ref_lang"].eqNullSafe(top["lang"]), "left").select(
        "ref_lang",
        class_shares.alias("class_shares"),
        F.coalesce("top.word", F.array().cast("array<string>")).alias("common"),
        F.coalesce(F.transform("top.count", lambda n: n / F.col("n_words")), F.array().cast("array<double>")).alias("word_shares"),
    )


def _with_rest(shares: Column) -> Column:
    """Shares followed by what they leave of one."""
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - _total(shares, "double"))))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = _total(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), "double") / 2
    return F.sqrt(F.greatest(F.lit(0.0), divergence))


def _distance_without_common_words() -> Column:
    shares = _with_rest(F.col("word_shares"))
    return _distance(F.transform(shares, lambda _, i: (i == F.size("common")).cast("double")), shares)


def _farthest_words() -> Column:
    """The word distance up to which a text of ``n_words`` can be of the language.

    A text drawn from the reference itself has a divergence of about one part in ``8 ln 2`` of a
    word for each common word, which is added to what long texts may have.
    """
    by_chance = F.size("common") / (8 * math.log(2) * F.col("n_words"))
    return F.least(FARTHEST_WORDS * F.col("without"), F.sqrt(F.pow(FARTHEST_WORDS_LONG * F.col("without"), F.lit(2)) + by_chance))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` marks texts of under ten words or with over a fifth of their words in repeated
    windows. ``kept`` is false for those, and for texts of fifty words or more that lie too far
    from their language's character classes or common words. A null text has no words and fails.
    Rows are kept as they come, repeated ones too; other columns are ignored.
    """
    references = written(language_references(docs).withColumn("without", _distance_without_common_words()), "references")
    rows = docs.select("doc_id", "text", "lang").withColumn("words", _words(F.coalesce("text", F.lit(""))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = _with_repeated_words(rows.withColumn("lines", lines)).select(
        "doc_id",
        "lang",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        _marks(F.col("text")).alias("marks"),
        F.length("text").alias("chars"),
    )
    rows = rows.withColumn("classes", F.array(*_class_counts().values()))
    rows = rows.withColumn("n_symbols", _count(F.col("marks"), SYMBOLS).cast("bigint"))
    rows = rows.join(references, rows["lang"].eqNullSafe(references["ref_lang"]), "left")
    seen = F.filter(F.transform("words", F.lower), lambda w: F.array_contains("common", w))
    own_words = _once(
        seen,
        lambda words: F.transform("common", lambda c: F.size(F.filter(words, lambda w: w == c)) / F.greatest("n_words", F.lit(1))),
    )
    own_classes = F.transform("classes", lambda n: n / F.greatest("chars", F.lit(1)))
    rows = rows.withColumn("own_words", own_words).withColumn("own_classes", own_classes)
    judged = F.col("n_words") >= JUDGED_WORDS
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(judged, _distance(_with_rest(F.col("own_classes")), _with_rest(F.col("class_shares")))).alias("class_distance"),
        F.when(judged, _distance(_with_rest(F.col("own_words")), _with_rest(F.col("word_shares")))).alias("word_distance"),
        F.when(judged, _farthest_words()).alias("farthest_words"),
    )
    far = (F.col("class_distance") > FARTHEST_CLASSES) | (F.col("word_distance") > F.col("farthest_words"))
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("farthest_words")
