"""Hard negatives: for an anchor and each of its closest positives, close rows of another label.

The score of two vectors is the integer inner product of their components in
256ths.  An anchor's positives are its first rows of the same label; each
opens a window of scores, a fixed share of its own, and the first rows of other
labels inside the window are its negatives.

Vectors are packed into blocks, and every block of anchors meets every block of
rows, so no task holds the table and no pair leaves a task unless it can still
be an answer: a positive must be among the first of its block, a negative among
the first of its block in some window.  The pairs then go through one
secondary sort.  Anchor, descending score and id are packed into a key whose
byte order is the order of the answers; partitioning by anchor and sorting
within partitions (``repartitionAndSortWithinPartitions`` for DataFrames) lets
an iterator open a window when a positive comes by and emit the negatives that
follow, without ever holding the pairs of an anchor.

Defined results for odd rows: rows without id, label or vector, or with a
component that is null or no finite number, take no part; of several rows with
one id the first by label and vector counts; components that one of two
vectors lacks count as 0; equal scores are ordered by id; anchors without
positives and positives without negatives give no rows; extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.session import materialize

SCALE = 256
BLOCK_ROWS = 8192
BLOCK_BYTES = 1 << 22
EXACT = 2.0 ** 53
SIGN = np.uint64(1 << 63)
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
BLOCK = "lane long, ids binary, labels binary, vectors binary, goals binary"
PAIR = "anchor_id long, id long, score long"


def _ordered(values: np.ndarray) -> np.ndarray:
    """Signed integers as unsigned ones of the same order."""
    return values.astype(np.int64).view(np.uint64) ^ SIGN


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of components, short ones filled with zeros; a null component is no number."""
    flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _pack(batches: Iterator[pa.RecordBatch], lanes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive rows; ``goals`` are the scores of an anchor's positives, as many for each row."""
    lane, last = TaskContext.get().partitionId() % lanes, None
    for batch in batches:
        lengths = batch.column(2).value_lengths()
        width = max(1, max(lengths.drop_null().to_pylist(), default=1))
        step = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * width)))
        for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            vectors = _matrix(part.column(2), width)
            good = np.isfinite(vectors).all(axis=1)
            ids, labels, vectors = ids[good], labels[good], np.floor(SCALE * vectors[good])
            first = np.ones(len(ids), bool)
            first[1:] = ids[1:] != ids[:-1]
            first[:1] = last is None or ids[:1] != last
            if not first.any():
                continue
            last = ids[-1]
            goals = part.column(3)
            goals = _matrix(goals, max(1, max(goals.value_lengths().to_pylist())))[good][first].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lane])] + [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary())
                                      for a in (ids[first].astype(np.int64), labels[first].astype(np.int64), vectors[first], goals)],
                ["lane", "ids", "labels", "vectors", "goals"])


def vector_blocks(rows: DataFrame, lanes: int) -> DataFrame:
    """``(vec_id, label, embedding, goals)`` packed into blocks, in the order of ids within a block."""
    return (rows.repartition(lanes, "vec_id").sortWithinPartitions("vec_id", "label", "embedding")
            .mapInArrow(lambda batches: _pack(batches, lanes), BLOCK))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of two matrices; beyond 64 bits the greatest or smallest such integer."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    limits = np.iinfo(np.int64)
    return np.clip(whole[0] @ whole[1].T, limits.min, limits.max).astype(np.int64)


def _first(found: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Those ``n`` positions of ``found`` with the greatest values, ties in their order."""
    if len(found) > n:
        found = found[values[found] >= np.partition(values[found], -n)[-n]]
    return found[np.argsort(-values[found], kind="stable")[:n]]


def _window(goal: int, low: int, high: int) -> tuple[int, int]:
    """Least and greatest score that are ``low`` to ``high`` percent of ``goal``."""
    return -(-low * goal // 100), high * goal // 100


def _pairs(batches: Iterator[pa.RecordBatch], choose) -> Iterator[pa.RecordBatch]:
    """For each anchor of a block, the rows of the other block that ``choose`` picks."""
    for batch in batches:
        for block in batch.to_pylist():
            a_ids, a_labels, ids, labels = (np.frombuffer(block[c], np.int64) for c in ("a_ids", "a_labels", "ids", "labels"))
            goals = np.frombuffer(block["a_goals"], np.int64).reshape(len(a_ids), -1).tolist()
            table = scores(*(np.frombuffer(block[c]).reshape(len(n), -1) for c, n in (("a_vectors", a_ids), ("vectors", ids))))
            same = {label: labels == label for label in np.unique(a_labels)}
            out = [choose(table[i], ids, same[a_labels[i]], a_ids[i], goals[i]) for i in range(len(a_ids))]
            anchors = np.repeat(np.arange(len(a_ids)), [len(f) for f in out])
            found = np.concatenate(out).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a_ids[anchors]), pa.array(ids[found]), pa.array(table[anchors, found])],
                                             ["anchor_id", "id", "score"])


def block_pairs(anchors: DataFrame, rows: DataFrame, lanes: int, choose) -> DataFrame:
    """Every block of anchors against every block of rows: a copy of each anchor block goes to each lane of rows.

    The copies grow with anchors times lanes, far beyond the size of the anchors, so they are never broadcast.
    """
    copies = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"),
                            *[F.col(c).alias("a_" + c) for c in ("ids", "labels", "vectors", "goals")])
    return rows.join(copies.hint("merge"), "lane").mapInArrow(lambda batches: _pairs(batches, choose), PAIR)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs as sort keys: anchor, descending score, positives first, id."""
    for batch in batches:
        keys = np.empty(len(batch), KEY)
        anchor, found, score, negative = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        keys["anchor"], keys["score"], keys["negative"], keys["id"] = _ordered(anchor), ~_ordered(score), negative, _ordered(found)
        ends = np.arange(len(keys) + 1, dtype=np.int32) * KEY.itemsize
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])],
            ["anchor_id", "key"])


def _emit(batches: Iterator[pa.RecordBatch], negatives: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Walk sorted keys once: positives open windows, negatives go to the open windows that hold their score."""
    anchor, windows, out = None, [], []
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), KEY)
        columns = [(c.astype(np.uint64) ^ SIGN).view(np.int64).tolist() for c in (keys["anchor"], ~keys["score"].astype(np.uint64), keys["id"])]
        for of, score, found, negative in zip(*columns, keys["negative"].tolist()):
            if of != anchor:
                anchor, windows = of, []
            if not negative:
                windows.append([found, score, *_window(score, low, high), 0])
                continue
            for window in windows:
                if window[2] <= score <= window[3] and window[4] < negatives:
                    window[4] += 1
                    out.append((anchor, window[0], window[4], found, window[1], score))
        if out:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
            out = []


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the anchors among all ``vectors`` (``vec_id, label, embedding``).

    A negative scores ``low`` to ``high`` percent of its positive.  ``rank``
    counts the negatives of an anchor and positive from 1.
    """
    rows = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    none = F.array().cast("array<long>")
    lanes = rows.count() // BLOCK_ROWS + 1
    blocks = materialize(vector_blocks(rows.withColumn("goals", none), lanes), "vector-blocks")
    anchors = rows.where(is_anchor)
    anchor_lanes = anchors.count() // BLOCK_ROWS + 1

    def same_label(values, ids, same, anchor_id, goals):
        return _first(np.flatnonzero(same & (ids != anchor_id)), values, positives)

    def other_label(values, ids, same, anchor_id, goals):
        found = []
        for least, greatest in {_window(goal, low, high) for goal in goals if goal >= 0}:
            found.append(_first(np.flatnonzero(~same & (values >= least) & (values <= greatest)), values, negatives))
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    closest = block_pairs(vector_blocks(anchors.withColumn("goals", none), anchor_lanes), blocks, lanes, same_label)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    closest = materialize(closest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"),
                          "positives")
    goals = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("goals"))
    close = block_pairs(vector_blocks(anchors.join(goals, "vec_id"), anchor_lanes), blocks, lanes, other_label)
    pairs = closest.withColumn("negative", F.lit(0)).unionByName(close.withColumn("negative", F.lit(1)))
    keyed = pairs.mapInArrow(_with_keys, "anchor_id long, key binary")
    return (keyed.repartition("anchor_id").sortWithinPartitions("key").select("key")
            .mapInArrow(lambda batches: _emit(batches, negatives, low, high),
                        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
