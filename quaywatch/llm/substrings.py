"""Substring dedup: remove long word runs that an earlier document already holds.

A window is ``size`` consecutive words.  A word is removed when a window over it
also occurs in a document with a smaller doc_id.

Every window is named by its anchor, the smallest hash of the short word runs in
it, so equal windows have equal anchors and neighbouring windows mostly share
one.  A passage is a run of windows with one anchor.  Anchors of one document
alone need no more work, and of equal passages only the first goes on: its
copies are removed whole.  Different passages of one anchor form the reference
shards: each shard streams its passages in order of doc_id through a suffix
automaton of the earlier ones, whose matching statistics give the maximal spans to remove.

Automata of a whole corpus cannot be broadcast, so a shard holds only passages
that can match.  An anchor with more than ``HOT_PASSAGES`` passages, which an
automaton should not hold, is settled window by window with hashes instead.

Defined results for odd rows: null texts have no words; documents under
``size`` words stay whole; repeats inside one document stay; rows that repeat a
doc_id count as one document; rows without a doc_id stay whole, as no order
places them; an empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.llm.hashes import hashed_words, mix, shingles, slices, weights
from quaywatch.session import materialize
from quaywatch.sources.tables import read_table

ANCHOR_WORDS = 8
HOT_PASSAGES = 2_000
SHARD_PASSAGES = 20_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span:])


def _range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to each end."""
    up, down = weights(len(words))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def find_passages(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, anchor, print, start, windows)``: runs of windows that share an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                words, bounds = hashed_words(rows.column(1))
                if len(words) < size:
                    continue
                anchors = _lowest(shingles(words, ANCHOR_WORDS), size - ANCHOR_WORDS + 1)
                row = np.repeat(np.arange(len(rows)), np.diff(bounds))[: len(anchors)]
                whole = np.arange(len(anchors)) + size <= bounds[row + 1]
                same = np.concatenate(([False], whole[1:] & whole[:-1] & (anchors[1:] == anchors[:-1])))
                starts = np.flatnonzero(whole & ~same)
                ends = np.flatnonzero(whole & ~np.concatenate((same[1:], [False]))) + 1
                prints = _range_hashes(words, starts, ends + size - 1)
                ids = rows.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[row[starts]]), pa.array(anchors[starts].view(np.int64)), pa.array(prints.view(np.int64)),
                    pa.array((starts - bounds[row[starts]]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))],
                    ["doc_id", "anchor", "print", "start", "windows"])

    return docs.mapInArrow(run, "doc_id long, anchor long, print long, start int, windows int")


class SuffixAutomaton:
    """All word runs of the passages added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs that end ``state`` and then ``word``."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(dict(self.next[to]), self.link[to], self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Matching statistics: for each word, how many words up to it form a run that was added."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def _spans(lengths: Iterator[int], size: int, offset: int) -> Iterator[tuple[int, int]]:
    """Maximal spans covered by matches of at least ``size`` words."""
    start = end = -1
    for i, n in enumerate(lengths):
        if n >= size:
            if i + 1 - size > end:
                if end > 0:
                    yield offset + start, offset + end
                start = i + 1 - size
            end = i + 1
    if end > 0:
        yield offset + start, offset + end


def _shard_spans(table: pa.Table, size: int) -> pa.Table:
    """The spans to remove from the passages of one shard, anchor by anchor in order of doc_id."""
    found: list[tuple[int, int, int]] = []
    table = table.sort_by([("anchor", "ascending"), ("doc_id", "ascending")])
    anchor, doc, automaton, waiting = None, None, SuffixAutomaton(), []
    for a, d, start, text in zip(*(table.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "passage"))):
        if a != anchor:
            anchor, automaton, waiting = a, SuffixAutomaton(), []
        elif d != doc:
            for words in waiting:
                automaton.add(words)
            waiting = []
        doc, words = d, text.split(b" ")
        lengths = list(automaton.matches(words))
        found += [(d, s, e) for s, e in _spans(lengths, size, start)]
        if lengths[-1] < len(words):
            waiting.append(words)
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("doc_id", "start", "end"), columns)})


def _open_passages(docs: DataFrame, passages: DataFrame, size: int, by_window: bool) -> DataFrame:
    """The words of passages, or for ``by_window`` a hash of each of their windows."""
    lists = passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, (doc, at) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                if by_window:
                    words, _ = hashed_words(batch.column(1).slice(i, 1))
                    for p in at:
                        starts = np.arange(p["start"], p["start"] + p["windows"])
                        prints = _range_hashes(words, starts, starts + size).view(np.int64).tolist()
                        out += [(doc, p["anchor"], s, None, w) for s, w in zip(starts.tolist(), prints)]
                else:
                    words = batch.column(1)[i].as_buffer().to_pybytes().split()
                    out += [(doc, p["anchor"], p["start"], b" ".join(words[p["start"]: p["start"] + p["windows"] + size - 1]), None)
                            for p in at]
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "anchor", "start", "passage", "window"])

    return docs.join(lists, F.col("doc_id") == F.col("id")).select("doc_id", "text", "at").mapInArrow(
        run, "doc_id long, anchor long, start long, passage binary, window long")


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, start, end)`` in words: what an earlier document already holds; spans may overlap."""
    passages = materialize(find_passages(docs, size), "passages")
    anchors = passages.groupBy(F.col("anchor").alias("anchor_")).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor_")
    shared = materialize(passages.join(anchors, F.col("anchor") == F.col("anchor_"), "left_semi"), "shared-passages")
    first_of = shared.groupBy(F.col("anchor").alias("anchor_"), F.col("print").alias("print_")).agg(F.min("doc_id").alias("first_id"))
    judged = materialize(shared.join(first_of, (F.col("anchor") == F.col("anchor_")) & (F.col("print") == F.col("print_"))),
                         "judged-passages")
    equal = judged.where("doc_id > first_id").select(
        "doc_id", F.col("start").cast("long"), (F.col("start") + F.col("windows") + size - 1).cast("long").alias("end"))
    different = judged.where("doc_id = first_id").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).select(
        "doc_id", "anchor", "start", "windows", "n")
    few, hot = different.where(f"n BETWEEN 2 AND {HOT_PASSAGES}"), different.where(f"n > {HOT_PASSAGES}")
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, few.count() // SHARD_PASSAGES)
    matched = _open_passages(docs, few, size, False).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(
        lambda t: _shard_spans(t, size), "doc_id long, start long, end long")
    first = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    windows = _open_passages(docs, hot, size, True).withColumn("first_id", first).where("doc_id > first_id").select(
        "doc_id", "start", (F.col("start") + size).alias("end"))
    return equal.unionByName(matched).unionByName(windows)


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text without repeated words, the others joined by blanks."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs.where("doc_id IS NOT NULL"), size).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans_of in zip(batch.column(1), batch.column(2).to_pylist()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if spans_of:
                    keep = np.ones(len(words), bool)
                    for s in spans_of:
                        keep[s["start"]: s["end"]] = False
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one holds in runs of 50, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
