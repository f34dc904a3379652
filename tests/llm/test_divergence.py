"""Source divergence: all figures equal a plain computation over whole texts, whatever the digests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywatch.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, digest string, part string"


def plain(rows, min_documents, top):
    """The same audit in plain Python."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= min_documents)
        sources = sorted(s for g, s in counts if g == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        by = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(by[s][t] - by[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, by[s][t] - every[t]) for t in kept if counts[lang, s][t] and by[s][t] > every[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(found[:top if part == "term" else None], 1)}
    return out


def corpus():
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("Ab", "ça", "日本", "zo", "été") for b in "abcdefgh"]
    rows = []
    for i in range(300):
        lang, source = "xy"[i % 2], f"s{min(int(rng.integers(9)), 5)}"
        text = " ".join(rng.choice(words, size=rng.integers(0, 40), p=np.arange(40, 0, -1) / 820))
        rows.append((i, text + "1x,_Y" * (i % 3), lang, source, "d", "p"))
    return rows + [(1, None, None, None, None, None), (2, "", "x", None, "d", "p"), (3, "...", "empty", "a", "d", "p"),
                   (4, "word", "empty", "b", "d", "p"), rows[0], rows[0]]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long")], ids=["digests", "shared digests"])
def test_equals_plain_computation(spark, digest, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS_PER_TASK", 100)
    rows = corpus()
    got = divergence.source_divergence(spark.createDataFrame(rows, DOCS), min_documents=9, top=7, digest=digest)
    assert got.count() == len(set(map(tuple, got.collect())))
    assert set(map(tuple, got.collect())) == plain(rows, 9, 7)


def test_shares_of_huge_counts_are_exact(spark):
    n, total = 7 * 10**17, 9 * 10**17 + 1
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total))).first()[0]
    assert got == 1 + 10**9 * (n + 5) // total


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
