"""Jaccard links and components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from quaywatch.llm import jaccard


def shingle_set(text, size):
    w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(docs, size, percent):
    sets = {i: shingle_set(t, size) for i, t in docs}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus():
    rng = random.Random(11)

    def word():
        return rng.choice(["the", "of", "É", "Zug"]) if rng.random() < .3 else f"w{rng.randrange(4000)}"

    docs = [None, "", " \n", "one", "ONE", "one two", "one two", "one two three", "x\x1cy z é", "a b c"]
    for n in (12, 25, 60, 60, 200, 200, 900):
        base = [word() for _ in range(n)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, n // 25))):
                copy[rng.randrange(n)] = word()
            docs.append(" ".join(copy) + rng.choice(["", "", " tail"]))
    docs += [docs[-1], docs[-1].upper()]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return [(order[i] + 3, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("size,percent,block", [(3, 90, None), (5, 80, None), (5, 80, 700)])
def test_components_match_brute_force(spark, monkeypatch, size, percent, block):
    if block:
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
        monkeypatch.setattr(jaccard, "LARGE_GROUP", 4)
    docs = corpus()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(rows, size, percent).collect()}
    assert got == brute(docs, size, percent)


def test_linked_sets_always_meet_in_a_group_of_a_part(spark):
    rng = np.random.default_rng(1)
    classes = jaccard.SizeClasses(90)
    common = rng.integers(0, 2**63, 400).astype(np.uint64)
    rows, linked = [], set()
    for pair, n in enumerate([10, 11, 19, 40, 333, 2000] * 10):
        a = np.unique(np.concatenate((common[:n // 5], rng.integers(0, 2**63, n - n // 5).astype(np.uint64))))
        keep = n - int(rng.integers(0, n // 10 + 1))
        b = a[np.sort(rng.permutation(n)[:keep])]
        room = int(keep / .9) - n
        b = np.unique(np.concatenate((b, rng.integers(0, 2**63, max(0, room)).astype(np.uint64))))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 90 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
            linked.add(pair)
        for side, found in enumerate((a, b)):
            parts, spares = jaccard.part_prints(found, classes)
            rows += [(2 * pair + side, part, spares[part & 1]) for part in parts.view(np.int64).tolist()]
    parts = spark.createDataFrame(rows, "doc_id long, part long, spare int")
    groups = {}
    for r in jaccard.agreeing_parts(parts).collect():
        groups.setdefault(r["part"], set()).add(r["doc_id"])
    assert len(linked) > 20
    assert linked <= {p for p in range(60) for g in groups.values() if {2 * p, 2 * p + 1} <= g}


def test_counts_in_ranges_never_part_linked_sets_but_part_unrelated_ones():
    rng = np.random.default_rng(2)
    for n in (5, 300, 2040, 2060, 9000, 40_000):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        other = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        for keep in (1.0, 0.95, 0.9, 0.82):
            b = np.union1d(a[: int(n * keep)], other[: int(n * (1 - keep) / 4)])
            both = len(np.intersect1d(a, b))
            ranges = jaccard._common_ranges([jaccard.range_counts(a), jaccard.range_counts(b)])
            linked = 100 * both >= 80 * (len(a) + len(b) - both)
            assert not linked or jaccard._may_link(np.array([len(a)]), ranges[:1], len(b), ranges[1], 80)[0]
        ranges = jaccard._common_ranges([jaccard.range_counts(a), jaccard.range_counts(other)])
        assert not jaccard._may_link(np.array([len(a)]), ranges[:1], len(other), ranges[1], 80)[0]


def test_sets_with_known_connections_are_not_answered_again():
    base = np.arange(100, dtype=np.uint64)
    sets = [base[:98], base[:99], base, np.arange(500, 620, dtype=np.uint64)]
    label = [0, 0, 0, 1]
    answered = [i for i, _ in jaccard.family_links(sets, 90, lambda i: label[i] == label[2])]
    assert answered == [2, 3]


def test_empty_table(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_family_links_equal_all_pairs(percent):
    rng = np.random.default_rng(percent)
    found = 0
    for _ in range(20):
        base = rng.integers(0, 1 << 62, rng.integers(1, 300)).astype(np.uint64)
        sets = [np.unique(np.concatenate((base[:1], base[rng.random(len(base)) > rng.random() * 0.2],
                                          rng.integers(0, 1 << 62, rng.integers(0, 10)).astype(np.uint64))))
                for _ in range(rng.integers(1, 40))]
        sets.sort(key=len)
        for i, linked in jaccard.family_links(sets, percent):
            expected = [j for j in range(len(sets)) if j != i and 100 * len(np.intersect1d(sets[i], sets[j]))
                        >= percent * len(np.union1d(sets[i], sets[j]))]
            assert linked.tolist() == expected
            found += len(expected)
    assert found


def test_a_repeated_row_stays_once(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (3, "other words", "c"), (3, "other words", "c"), (None, None, "d"), (None, None, "e")]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r["source"] for r in kept.collect()) == ["a", "c", "d", "e"]


def test_filter_keeps_further_columns_and_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (2, text), (None, "a b c"), (None, "a b c"), (3, None)]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, copy_id string, repeat string, given string")
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["copy_id"], r["repeat"], r["given"]) for r in kept.collect()) == [
        (n, "x", "y", "z") for n in (0, 0, 1, 3)]
