"""Repeated passages against a brute-force search over all windows."""

import random
import re

import pytest

from quaywatch.llm import substrings


def brute(docs, size):
    first, out = {}, {}
    words = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(k, k + size)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def corpus():
    rng = random.Random(4)
    run = lambda n: [f"w{rng.randrange(3000)}é" if rng.random() < .7 else rng.choice(["the", "Of", "of"]) for _ in range(n)]
    passages = [run(n) for n in (20, 49, 50, 51, 60, 120, 300)] + [["ha"] * 130, ["a", "b"] * 60]
    docs = [None, "", "\n", " ".join(run(49))]
    for _ in range(60):
        words = run(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            p = list(rng.choice(passages))
            if rng.random() < .4:
                p[rng.randrange(len(p))] = "edit"
            words += p + run(rng.choice([0, 1, 30]))
        docs.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs += [docs[-1], docs[-1], " ".join(passages[6])]
    order = rng.sample(range(1000), len(docs))
    return list(zip(order, docs))


@pytest.mark.parametrize("hot", [2000, 5])
def test_kept_words_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_PASSAGES", hot)
    docs = corpus()
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substrings.remove_repeats(rows).collect()}
    want = brute(docs, 50)
    assert sum(w[1] for w in want.values()) > 1000
    assert got == want


def test_automaton_gives_the_longest_match():
    rng = random.Random(8)
    draw = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
    automaton, added = substrings.SuffixAutomaton(), []
    for _ in range(30):
        words = draw(rng.randrange(1, 25))
        held = {tuple(x[i:j]) for x in added for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        want = [max([n for n in range(1, i + 2) if tuple(words[i + 1 - n:i + 1]) in held], default=0) for i in range(len(words))]
        assert list(automaton.matches(words)) == want
        automaton.add(words)
        added.append(words)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_stay_whole(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text, 0), (1, text, 0), (2, text, 0), (None, None, 0)], "doc_id long, text string, id int")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in substrings.remove_repeats(docs).collect())
    assert got == [(0, 0, 0), (0, 60, 0), (1, 60, 0), (2, 60, 60)]
