"""Phrases whose words belong together, per language.

Only a phrase whose parts are all frequent can be frequent itself. So candidates grow word by word:

1. Runs of two, three and four words are hashed to 2^40 buckets and each bucket is summed. A run
   is hashed only if both runs that it extends lie in buckets that reached the threshold.
   A bitmap of fixed size tells the tasks which did; it may let a run through, but stops none.
2. At each place of the texts, the longest run that the bitmaps let through is kept. Equal runs are
   added up and dealt by their first two words, so all runs that begin with a phrase meet in one task.
   There they go into a double-array trie of bounded size. All runs move through it together, one
   word at a time, and add their number to each state they reach. The sums are exact.

Words are 64-bit hashes, seeded with their language, until the phrases are spelled at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.double_array import DoubleArray
from mercato.llm.staging import text_bytes, written

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
TRIE_PHRASES = 50_000  # runs in one trie, about 3 MB; tasks build them side by side
FILTER_BITS = 27
STRETCH = 1 << 18  # words that a task handles at once
ROW = 128  # words in a stored row, or a few more; Spark hands a task 10,000 rows at once
DISTINCT_WORDS = 200_000  # words that a task counts before it passes them on

_BREAK = b"."  # stands between pieces; texts are cut there, so it is never a word
_CUTS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_CUTS + bytes(range(65, 91)), b"\n" * len(_CUTS) + bytes(range(97, 123)))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS = [f"w{i}" for i in range(LONGEST)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ values >> np.uint64(29)


def pieces_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a break wherever a piece ends."""
    return text.translate(_PLAIN).replace(b"\n", b" . ").split()


def _symbols(words: list[bytes], lang: str) -> np.ndarray:
    """A word's symbol in its language. The two are hashed differently, as a word may be a language's name."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    own = _mixed(hashes ^ np.uint64(xxhash.xxh64_intdigest(lang.encode(), seed=1)))
    return np.where(hashes == np.uint64(xxhash.xxh64_intdigest(_BREAK)), np.uint64(0), own)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts' symbols in short rows that end with a break, so none cuts a phrase."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            rows = zip(part.column(0).to_pylist(), part.column(1))
            symbols = np.concatenate([np.append(_symbols(pieces_of(text.as_py()), lang), np.uint64(0)) for lang, text in rows])
            ends = np.flatnonzero(symbols == 0) + 1
            ends = ends[np.append(ends[1:] // ROW != ends[:-1] // ROW, True)]
            ends = pa.array(np.append(0, ends), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(symbols.view(np.int64)))], ["symbols"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counter in counts.items():
            counter.pop(_BREAK, None)
            words = list(counter)
            columns = [[lang] * len(words), pa.array(words, pa.binary()), _symbols(words, lang).view(np.int64), list(counter.values())]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *map(pa.array, columns[1:3]), pa.array(columns[3], pa.int64())], ["lang", "word", "symbol", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(pieces_of(text.as_py()))
            if sum(map(len, counts.values())) > DISTINCT_WORDS:
                yield from rows()
    yield from rows()


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The texts' symbols in stretches that end with a break."""
    for batch in batches:
        symbols = batch.column(0).flatten().to_numpy().view(np.uint64)
        breaks = np.flatnonzero(symbols == 0)
        start = 0
        while start < len(symbols):
            end = int(breaks[min(np.searchsorted(breaks, start + STRETCH), len(breaks) - 1)]) + 1
            yield symbols[start:end]
            start = end


def _runs(symbols: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the runs of two words, then of three, and so on.

    A run goes on only if the filter for its length lets it through, and a longer run needs both
    of the runs that it consists of.
    """
    place = np.flatnonzero(symbols)
    value = symbols[place]
    for bits in [None, *filters]:
        if bits is not None:
            at = _bucket(value) & ((1 << FILTER_BITS) - 1)
            likely = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            place, value = place[likely], value[likely]
            yield place, value
        both = np.flatnonzero(place[1:] == place[:-1] + 1)
        place, value = place[both], _mixed(value[both] * _FACTOR + value[both + 1])
    yield place, value


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(24)).astype(np.int64)


def _bucket_counts(filters: Broadcast) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in _stretches(batches):
            *_, (_, hashes) = _runs(symbols, filters.value)
            bucket, n = np.unique(_bucket(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n)], ["bucket", "n"])

    return counts


def _longest_runs(filters: Broadcast) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in _stretches(batches):
            length = np.zeros(len(symbols), np.int8)
            value = np.zeros(len(symbols), np.uint64)
            for m, (place, hashes) in zip(range(2, LONGEST + 1), _runs(symbols, filters.value)):
                length[place], value[place] = m, hashes
            place = np.flatnonzero(length)
            place = place[np.argsort(value[place])]  # equal runs lie together
            words = np.zeros((LONGEST, len(place)), np.uint64)
            for i in range(LONGEST):
                long = length[place] > i
                words[i, long] = symbols[place[long] + i]
            first = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0))[: len(place)])
            n = np.diff(np.append(first, len(place)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, words[:, first].view(np.int64)), pa.array(n)], [*_WORDS, "n"])

    return runs


def _filters(texts: DataFrame, min_count: int) -> list[np.ndarray]:
    """For runs of two words, of three and so on, a bitmap of the buckets that reach ``min_count``."""
    context = texts.sparkSession.sparkContext
    filters: list[np.ndarray] = []
    for _ in range(2, LONGEST + 1):
        counts = texts.mapInArrow(_bucket_counts(context.broadcast(filters)), "bucket bigint, n bigint")
        buckets = counts.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        bit = F.col("bucket").bitwiseAND((1 << FILTER_BITS) - 1)
        blocks = buckets.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits"))
        bits = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
        for block in blocks.collect():  # 4,096 rows of 4 KB at most
            bits[block.block] = np.frombuffer(block.bits, np.uint8)
        filters.append(bits.reshape(-1))
    return filters


def _trie_counts(min_count: int) -> Callable:
    def counts(share: pa.Table) -> pa.Table:
        runs = np.stack([share.column(w).to_numpy() for w in _WORDS], axis=1).view(np.uint64)
        trie = DoubleArray(runs)
        text = np.pad(runs, ((0, 0), (0, 1)))
        times = np.zeros(text.shape, np.int64)
        times[:, 0] = share.column("n").to_numpy()
        total = trie.count(text.reshape(-1), times.reshape(-1))
        state = np.flatnonzero(total >= min_count)
        words = trie.spelled(state)
        ends = np.append(0, np.cumsum((words > 0).sum(axis=1)))
        phrases = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[words > 0].view(np.int64)))
        return pa.table({"phrase": phrases, "n": total[state]})

    return counts


def phrase_counts(texts: DataFrame, min_count: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``phrase`` (its words' symbols) and ``n``, for phrases of two words or more that occur ``min_count`` times."""
    filters = texts.sparkSession.sparkContext.broadcast(_filters(texts, min_count))
    runs = texts.mapInArrow(_longest_runs(filters), f"{', '.join(f'{w} bigint' for w in _WORDS)}, n bigint")
    runs = written(runs.groupBy(*_WORDS).agg(F.sum("n").alias("n")), "runs")
    tries = max(1, -(-runs.count() // trie_phrases))
    share = F.pmod(F.xxhash64("w0", "w1"), F.lit(tries)).alias("share")  # runs that share two words share a trie
    return written(runs.groupBy(share).applyInArrow(_trie_counts(min_count), "phrase array<bigint>, n bigint"), "phrases")


def _weakest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase with the cut that scores lowest: ``a``, ``l``, ``r`` and ``score``."""
    cut = F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")
    cuts = phrases.select("phrase", F.col("n").alias("a"), cut)
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, F.lit(LONGEST)))
    cuts = cuts.join(parts.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(parts.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)").alias("score")
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("best"))
    return best.select("phrase", "a", "best.l", "best.r", "best.score")


def _most_frequent_around(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of these."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m ->"
        " transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))"
    )
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "n")
    return longer.groupBy("phrase").agg(F.max("n").alias("around"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, within: int = 80, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The ``top`` phrases of two to four words in each language, by how much their parts keep to each other.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; phrases lie within a
    piece. A phrase that occurs ``a`` times and is cut in two parts that occur ``l`` and ``r`` times
    scores 2,000,000 a / (l + r), rounded down; its lowest cut counts. Phrases that occur fewer than
    ``min_count`` times are left out, and those of which ``within`` percent or more lie in one longer
    phrase. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; equal scores rank by ``a``, then by the phrase's bytes. Rows without a language
    count as ``und``, a null text as empty, and repeated rows each on their own. Other columns are
    ignored.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    words = texts.mapInArrow(_word_counts, "lang string, word binary, symbol bigint, n bigint")
    words = written(words.groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n")), "words")
    phrases = phrase_counts(written(texts.mapInArrow(_encoded, "symbols array<bigint>"), "symbols"), min_count, trie_phrases)
    frequent = words.where(F.col("n") >= min_count)
    parts = phrases.unionByName(frequent.select(F.array("symbol").alias("phrase"), "n"))
    scored = _weakest_cut(phrases, parts).join(_most_frequent_around(phrases), "phrase", "left")
    kept = scored.where(F.expr(f"around is null or cast(100 as decimal(38,0)) * around < cast({within} as decimal(38,0)) * a"))
    kept = written(kept.drop("around"), "scored")
    spelled = kept.select("phrase", F.posexplode("phrase").alias("place", "symbol")).join(frequent.drop("n"), "symbol")
    spelled = spelled.groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    text = F.array_join(F.transform("words", lambda w: w.word.cast("string")), " ")
    named = kept.join(spelled.select(F.col("phrase"), "lang", text.alias("text")), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = _first(_first(named, top, F.pmod(F.xxhash64("text"), F.lit(256))), top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def _first(phrases: DataFrame, top: int, *share: Column) -> DataFrame:
    """The first ``top`` of each language, or of each share of one."""
    order = Window.partitionBy("lang", *share).orderBy(F.desc("score"), F.desc("a"), "text")
    return phrases.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
