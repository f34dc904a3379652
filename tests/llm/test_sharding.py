"""Shards: equal sizes, gapless slots and the corpus's mixture in every shard."""

from collections import Counter

from quaywatch.llm import sharding


def test_sizes_slots_and_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 37)
    source = lambda i: "hot" if i % 3 == 0 else None if i % 50 == 1 else f"s{i % 7}"
    rows = spark.createDataFrame([(i, source(i), "x") for i in range(1003)] + [(5, source(5), "x")],
                                 "doc_id long, source string, rank string")
    got = sharding.interleave(rows, 8).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([*range(1003), 5])
    sizes = Counter(r["shard"] for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
        mine = Counter(r["source"] for r in got if r["shard"] == shard)
        for s, total in Counter(r["source"] for r in got).items():
            assert abs(mine[s] - total / 8) < 2, (shard, s)


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, source string")
    assert len(sharding.interleave(rows, 16).collect()) == 2
    assert sharding.interleave(rows.limit(0), 16).count() == 0


def test_further_columns_of_any_name_pass_through(spark):
    rows = [(i, "ab"[i % 2], f"p{i}", f"s{i}", -1, f"g{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position string, slice_no string, slot int, given string")
    got = sharding.interleave(docs, 4)
    assert got.columns == ["doc_id", "source", "position", "slice_no", "given", "shard", "slot"]
    assert sorted(tuple(r)[:5] for r in got.collect()) == [(r[0], r[1], r[2], r[3], r[5]) for r in rows]
    assert sorted(r["slot"] for r in got.where("shard = 0").collect()) == list(range(5))
