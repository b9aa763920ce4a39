"""Boilerplate lines against exact site counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from mercato.llm.line_spread import remove_spread_lines, spread_lines

DOCS = "doc_id long, text string, source string, Spread string, _spread string"


def plain(docs, sites):
    seen = defaultdict(set)
    for _, text, source, *_ in docs:
        for line in (text or "").split("\n"):
            if line.strip(" \t\r\x0b\x0c") and source is not None:
                seen[line.strip(" \t\r\x0b\x0c")].add(source)
    spread = {line for line, on in seen.items() if len(on) >= sites}
    texts = Counter(text for _, text, *_ in docs)
    out = {}
    for doc_id, text, *_ in docs:
        kept = "\n".join(x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c") not in spread)
        out[doc_id] = text if text is None or (texts[text] > 1 and 2 * len(kept) < len(text)) else kept
    return spread, out


def test_removal_equals_exact_counts(spark):
    rng = random.Random(9)
    footers = {f"Footer {k}": k for k in range(5, 16)}  # a made-up footer on exactly k sites
    docs = []
    for i in range(400):
        own = [f"own line {i} {j} " + "text " * 6 for j in range(5)]
        own += [rng.choice(["  ", "", "\t"]) + f for f, k in footers.items() if i % 20 < k and rng.random() < 0.9]
        rng.shuffle(own)
        docs.append((i, "\n".join(own), f"site{i % 20}", "clash", "clash"))
    docs += [(1000 + i, "same page\non every site", f"site{i}", "", "") for i in range(20)]
    docs += [(2000, None, "site1", "", ""), (2001, "", None, "", ""), (2002, "\n\n \n", "site2", "", ""), (2003, "Footer 15", None, "", "")]
    docs += [(2004, "word " * 50_000 + "\nFooter 15", "site3", "", "")]
    docs += [(2005, "same page\non every site\nFooter 15\nown", "site4", "", "")]  # mostly boilerplate, but no copy
    frame = spark.createDataFrame(docs, DOCS)
    spread, expected = plain(docs, 10)
    assert len(spread) > 5
    assert (expected[1000], expected[2003], expected[2005]) == ("same page\non every site", "", "own")
    assert spread_lines(frame, 10).count() == len(spread)
    got = remove_spread_lines(frame, 10)
    assert got.columns == frame.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_empty_and_repeated_rows(spark):
    assert remove_spread_lines(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(1, "a\nown words here", "s", "", "")] * 2 + [(None, "a\nb", "t", "", "")]
    assert remove_spread_lines(spark.createDataFrame(rows, DOCS), 2).count() == 3
