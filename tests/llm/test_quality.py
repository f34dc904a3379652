"""Quality measures and verdicts against plain Python."""

import re

from quaywatch.llm import quality

GOOD = " ".join(f"word{i}" for i in range(80))
# Texts are made up for the test.
TEXTS = [None, "", " \n\t ", "a b", "a b c a b c", "x x x x x", GOOD, GOOD + " ### $$$ *** %%% &&& <<< |||",
         "same line here\n" * 40, "a\n\n \na\nb\r\nb\r\n", "é\u00a0ü " * 30, ("the cat sat on " + GOOD + " ") * 2,
         "\x0b\x0cw\x1cw\x85w", " ".join(str(i % 977) for i in range(20000)), GOOD]


def measures(text):
    w = re.findall("[^\x20\x09-\x0D]+", text or "")
    grams, hit = {}, set()
    for i in range(len(w) - 2):
        grams.setdefault(tuple(w[i:i + 3]), []).append(i)
    for at in grams.values():
        if len(at) > 1:
            hit.update(j for i in at for j in (i, i + 1, i + 2))
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def test_measures_match_plain_python(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = measures(text)
        assert tuple(got[i][k] for k in quality.MEASURES) == want, i
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert got[6]["kept"] and got[14]["kept"] and not got[8]["kept"]


def test_filter_gives_the_verdicts_of_any_order_and_keeps_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    reverse = quality.keep_good(docs, tuple(reversed(quality.CASCADE)))
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in reverse.collect())
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rules_run_by_rejection_per_cost(spark):
    rules = (quality.Rule("never", lambda m: m["n_repeat_words"] < 0), quality.Rule("often", lambda m: m["n_words"] < 1000))
    docs = spark.createDataFrame([(1, GOOD)] * 20, "doc_id long, text string")
    assert [r.name for r in quality.order_rules(docs, rules)] == ["often", "never"]
