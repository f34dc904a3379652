"""Language ID: held-out accuracy on made-up languages, and what each piece of evidence adds."""

import random

import pyarrow as pa

from quaywatch.llm import language as lang

SYLLABLES = {"aa": ["la", "ke", "mo", "ti"], "bb": ["schn", "urg", "eit", "ab"], "cc": ["que", "oir", "é", "eau"]}


def text(rng, language, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(3)) for _ in range(n))


def rows(rng, n):
    for i in range(n):
        language = rng.choice(list(SYLLABLES))
        yield (i, text(rng, language), language, None, f"{language}.example", f"www.{language}.example", language)


SCHEMA = "id long, text string, declared string, suffix string, domain string, host string, likely string"


def test_held_out_accuracy_and_weak_texts(spark):
    rng = random.Random(6)
    model = lang.train(spark.createDataFrame([(r[1], r[6]) for r in rows(rng, 90)], "text string, lang string"))
    data = list(rows(rng, 200))
    # Without text the declared language, the suffix or the host must decide.
    data += [(900, None, "bb", None, None, None, "bb"), (901, "", None, None, "cc.example", "www.cc.example", "cc"),
             (902, "12", None, None, "aa.example", "new.aa.example", "aa"), (903, None, None, None, None, None, "")]
    table = spark.createDataFrame(data, SCHEMA)
    got = {r["id"]: r for r in lang.identify(table, model).collect()}
    assert len(got) == len(data)
    # The input's own columns pass through, also where the operator uses their names.
    assert all(got[r[0]]["likely"] == r[6] and got[r[0]]["host"] == r[5] for r in data)
    assert sum(got[r[0]]["language"] == r[6] for r in data[:200]) >= 195
    assert [got[i]["language"] for i in (900, 901, 902)] == ["bb", "cc", "aa"]
    assert got[903]["language"] in SYLLABLES and all(0 < r["confidence"] <= 1 for r in got.values())


def test_languages_of_a_sorted_table(spark):
    rng = random.Random(8)
    data = [(text(rng, "aa", 5), "aa") for _ in range(4200)] + [(text(rng, x), x) for x in ("bb", "cc") for _ in range(20)]
    table = spark.createDataFrame(data, "text string, lang string").coalesce(1)
    for model in (lang.train(table), lang.train(table, sample_rows=30)):
        assert model.languages == ["aa", "bb", "cc"]
        likely = model.likelihoods(pa.array([text(rng, x) for x in model.languages]))
        assert likely.argmax(1).tolist() == [0, 1, 2]


def test_pages(spark):
    html = '<!DOCTYPE html><HTML class=x lang="de-AT"><script>var a="<p>"</script><!-- no --><p>Guten <b>Tag</b></p>'
    pages = spark.createDataFrame([(1, "HTTPS://www.News.Example.at:80/x", html), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    one, two, three = sorted(lang.html_evidence(pages).collect(), key=lambda r: r["page_id"])
    assert (one["declared"], one["host"], one["domain"], one["suffix"]) == ("de", "news.example.at", "example.at", "at")
    assert one["text"].split() == ["Guten", "Tag"]
    assert two["text"] is None and two["host"] is None and three["host"] is None
    model = lang.train(pages.selectExpr("html AS text", "url AS lang"))
    assert lang.identify(lang.html_evidence(pages.limit(0)).select("text", "declared", "suffix", "domain", "host"), model).count() == 0
