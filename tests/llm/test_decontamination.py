"""Benchmark search against a brute-force search over all windows."""

import random
import re

import pytest

from quaywatch.llm import decontamination as d


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        for i in range(max(1, len(b) - 9)):
            window = b[i:i + 10]
            for j in range(len(w) - len(window) + 1) if window else ():
                if w[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def cases():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("aa bb CC dd é9 ü".split()) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([30, 12, 10, 9, 4, 1, 25, 25])] + [(20, None), (21, " ?!"), (22, "zz yy")]
    items.append((23, items[0][1]))
    docs = [None, "", "?", "ZZ, yy", "zz", *[some(n) for n in (50, 300, 9, 2000)]]
    docs += [f"x {items[0][1]} y {items[6][1].upper()}-{items[6][1]}", items[1][1], items[1][1]]
    return list(enumerate(docs)), items


def check(spark):
    docs, items = cases()
    got = d.find_benchmark(spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, items string"),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == brute(docs[r["doc_id"]][1], items), r["doc_id"]


def test_one_pass_matches_brute_force(spark):
    check(spark)


def test_patterns_in_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(d, "PATTERNS_AT_ONCE", 40)
    check(spark)


def test_filter_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "zz yy"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ZZ yy")], "item_id long, text string")
    assert sorted(r[0] for r in d.drop_contaminated(docs, items).collect()) == [2, 3]
    assert d.drop_contaminated(docs, items.limit(0)).count() == 3
    assert d.find_benchmark(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("at_once", [200_000, 1])
def test_rows_without_or_with_equal_ids_stay_apart(spark, monkeypatch, at_once):
    monkeypatch.setattr(d, "PATTERNS_AT_ONCE", at_once)
    rows = [(None, "zz yy a"), (None, "b c clean"), (None, "b c ww"), (5, "zz yy ww"), (5, "zz yy ww"), (5, "all is clean")]
    docs = spark.createDataFrame([(*r, 1, "k", "h") for r in rows], "doc_id long, text string, row long, key string, hit_id string")
    items = spark.createDataFrame([(1, "ZZ yy"), (2, "ww")], "item_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in d.find_benchmark(docs, items).collect())
    assert got == [(0, 3, 0, []), (0, 3, 1, ["2"]), (0, 3, 2, ["1"]), (5, 3, 0, []), (5, 3, 3, ["1", "2"]), (5, 3, 3, ["1", "2"])]
    kept = d.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["all is clean", "b c clean"]
