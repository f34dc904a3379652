"""Hard negatives: equal to comparing every pair, with odd rows, ties and repeated ids."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywatch.llm import negatives

VECTORS = "vec_id long, label int, embedding array<float>, key string, goals string, lane int"


def plain(rows):
    """All pairs compared one by one."""
    kept = {}
    for vec_id, label, vector, *_ in sorted(rows, key=lambda r: (str(r[0]), str(r[1]), [x if x is not None else -9 for x in r[2] or []])):
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = set()
    for a, (label, vector) in kept.items():
        if a % 5:
            continue
        order = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in kept.items() if i != a)
        for p_score, p, _ in [o for o in order if o[2] == label][:5]:
            found = [o for o in order if o[2] != label and 30 * -p_score <= 100 * -o[0] <= 90 * -p_score][:10]
            out |= {(a, p, rank, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(found, 1)}
    return out


def table():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(3, 6))
    rows = []
    for i in range(-20, 180):
        vector = (centres[rng.integers(3)] + rng.normal(size=6) * 0.7).round(1).tolist()
        rows.append((i, int(rng.integers(3)), vector, "k", "g", 1))
    rows += [(500, None, [1.0] * 6, "k", "g", 1), (505, 1, None, "k", "g", 1), (510, 1, [1.0, None] * 3, "k", "g", 1),
             (515, 1, [float("nan")] * 6, "k", "g", 1), (520, 1, [float("inf")] * 6, "k", "g", 1), (None, 1, [1.0] * 6, "k", "g", 1),
             (525, 1, [], None, None, None), (530, 2, [2.0, 1.0], "k", "g", 1), (535, 1, [0.0] * 6, "k", "g", 1), (540, 7, [1.0] * 6, "k", "g", 1)]
    return rows + rows[30:60] + [(25, 0, [9.0] * 6, "k", "g", 1)]


@pytest.mark.parametrize("block_rows", [17, 8192])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    got = negatives.hard_negatives(spark.createDataFrame(table(), VECTORS), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) > 300
    assert set(map(tuple, got)) == plain(table())


def test_scores_of_great_components_are_exact():
    a, b = np.array([[2.0**30, 3.0]]), np.array([[2.0**30, 1.0], [2.0**60, 0.0], [-2.0**60, 0.0]])
    assert negatives.scores(a, b).tolist() == [[2**60 + 3, 2**63 - 1, -2**63]]


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).collect() == []


def test_copies_of_anchor_blocks_do_not_pass_through_the_driver(spark):
    rows = spark.range(60).selectExpr("id AS vec_id", "CAST(id % 3 AS INT) AS label",
                                      "array(CAST(id AS FLOAT)) AS embedding", "array(0L) AS goals")
    blocks = negatives.vector_blocks(rows, 4)
    pairs = negatives.block_pairs(negatives.vector_blocks(rows.where("vec_id % 5 = 0"), 1), blocks, 4,
                                  lambda values, ids, same, anchor_id, goals: np.arange(len(ids)))
    assert len(pairs.collect()) == 12 * 60
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
