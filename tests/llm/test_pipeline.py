"""The corpus pipeline on a few made-up documents: each stage's decision takes effect."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, n=200):
    return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(start, start + n))


def test_stages(spark, tmp_path):
    leak = words(9, 15)
    texts = {1: words(0) + " end", 2: words(0) + " fin", 3: words(300), 4: "too short", 5: words(450, 150) + " password=0123abcd4567efab now",
             6: None, 7: words(600, 60) + " other " + leak}
    # The password above is made up for the test.
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak.upper() + " x")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept[0] == [1, 2, 3, 5, 7] and kept[1] == [1, 3, 5, 7]
    assert 7 not in kept[2] and kept[3] == kept[2] and 5 in kept[3]
    clean = {r["doc_id"]: r for r in docs.collect()}
    assert "0123abcd" not in clean[5]["text"] and clean[5]["n_chars"] == len(clean[5]["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept[3])
