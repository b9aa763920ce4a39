"""Quality counts against plain Python, and verdicts on made-up prose and junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from mercato.llm.quality import quality_rules

DOCS = "doc_id long, text string, lang string, words string, rank string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    hit = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(10)
    texts = [None, "", " \n\t", "a", "é#|ß <b>", "x\n x\nx\n\n\nx"]
    for _ in range(150):
        texts.append("".join(rng.choice(["of", "A", "é", "%%", "7."]) + rng.choice([" ", " ", "\n", "\t\r", "  "]) for _ in range(rng.randrange(80))))
    texts += [" ".join(f"w{i % 7_000}" for i in range(12_000)), texts[-1]]
    docs = [(i, t, rng.choice(["en", None]), "clash", "clash") for i, t in enumerate(texts)]
    rows = quality_rules(spark.createDataFrame(docs, DOCS)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: plain(t) for i, t, *_ in docs}
    assert all(not r.kept for r in rows if r.base_failed)
    assert quality_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(11)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]

    def prose():
        return " ".join(rng.choice(common) if rng.random() < 0.4 else f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(200))

    docs = [(i, prose(), "en", "", "") for i in range(200)]
    docs += [(1000 + i, " | ".join(f"#{rng.randrange(10**6)}%" for _ in range(100)), "en", "", "") for i in range(5)]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(docs, DOCS)).where("kept").collect()}
    assert kept == set(range(200))


def test_word_salad_and_other_languages_go(spark):
    """Made-up texts: both languages take a fifth of their words from a few common ones."""
    rng = random.Random(12)
    common = {"en": ["the", "of", "and", "to", "in", "is", "that", "it"], "de": ["der", "die", "und", "den", "von", "zu", "das", "mit"]}

    def text(words, n):
        rare = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(7))
        said = [rng.choice(words) if words and rng.random() < 0.22 else rare() for _ in range(n)]
        return ". ".join(" ".join(said[i : i + 9]).capitalize() for i in range(0, n, 9)) + "."

    lengths = [150, 300, 900]
    docs = [(i, text(common[lang], lengths[i % 3]), lang, "", "") for i in range(300) for lang in [("en", "de")[i % 2]]]
    docs += [(1000 + i, text([], [60, *lengths][i % 4]), "en", "", "") for i in range(8)]
    docs += [(2000 + i, text(common["de"], [60, *lengths][i % 4]), "en", "", "") for i in range(8)]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(docs, DOCS)).where("kept").collect()}
    assert kept == set(range(300))


def test_markup_debris_and_capitals(spark):
    """Made-up texts. Debris has ordinary words between its marks; capitals don't hide common words."""
    rng = random.Random(13)
    common = ["the", "of", "and", "to", "in", "is", "that", "it"]

    def text(between):
        said = [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(7)) for _ in range(200)]
        return " ".join(word + between() for word in said)

    docs = [(i, text(str), "en", "", "") for i in range(100)]
    docs += [(100 + i, " ".join(w.capitalize() if w in common else w for w in text(str).split()), "en", "", "") for i in range(5)]
    docs += [(1000 + i, text(lambda: " " + "".join(rng.choice("=_{}[]~/+\\^@`") for _ in range(8))), "en", "", "") for i in range(5)]
    rows = {r.doc_id: r for r in quality_rules(spark.createDataFrame(docs, DOCS)).collect()}
    assert {i for i, r in rows.items() if r.kept} == set(range(105))
    assert all(rows[i].word_distance < 0.2 for i in range(100, 105))
    assert all(rows[i].class_distance > 0.4 and rows[i].n_symbols == 0 for i in range(1000, 1005))
