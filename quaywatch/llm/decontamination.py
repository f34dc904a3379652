"""Benchmark decontamination: find passages of benchmark items inside documents.

An item's windows of consecutive words are the patterns of a Wu-Manber search
whose letters are words.  The search looks at the last few words (the block) of
the place where a pattern could end.  A shift table tells how far the nearest
pattern end can be: a block that no pattern holds skips almost a whole window.
Where the shift is zero, the block picks the patterns that end in it, and only
those are compared word by word.

Patterns go to the tasks in blocks of bounded size, so the benchmark may be of
any size; usually one pass over the documents does.  For more, rows are numbered
and each pass is stored before the next block is read.

Defined results for odd rows: null or empty texts have no words and no hits;
an item without words has no window; a null item_id still marks words but is
not listed; repeated rows and rows without a doc_id each get their own result;
an empty benchmark leaves all documents clean; further columns of either table
don't matter, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.session import materialize
from quaywatch.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 2
#: Patterns sent to the tasks at once.
PATTERNS_AT_ONCE = 200_000
FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<string>"

#: ASCII letters in lower case and digits stay, other ASCII characters become blanks, all else stays.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def words(text: pa.StringScalar) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any characters beyond ASCII."""
    return text.as_buffer().to_pybytes().translate(LETTERS).split() if text.is_valid else []


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows ``(words, items)``; an item of fewer words is one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                w = words(text)
                windows = {b" ".join(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} - {b""}
                yield pa.RecordBatch.from_pydict(
                    {"words": pa.array(sorted(windows), pa.binary()),
                     "item": pa.array([item] * len(windows), pa.string())})

    columns = benchmark.select(F.col("item_id").cast("string"), "text")
    return columns.mapInArrow(run, "words binary, item string").groupBy("words").agg(F.collect_set("item").alias("items"))


class PatternSearch:
    """Wu-Manber search for one length of patterns over lists of words."""

    def __init__(self, length: int, patterns: dict[tuple, list]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ends: dict[tuple, list[tuple]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.farthest), length - end)
            self.ends[pattern[-self.block:]].append((pattern, items))

    def find(self, w: list[bytes]) -> Iterator[tuple[int, int, list]]:
        """``(start, end, items)`` of every occurrence, in order."""
        end, last, block, length = self.length, len(w), self.block, self.length
        shift, farthest = self.shift.get, self.farthest
        while end <= last:
            part = tuple(w[end - block:end])
            step = shift(part, farthest)
            if not step:
                for pattern, items in self.ends.get(part, ()):
                    if w[end - length] == pattern[0] and tuple(w[end - length:end]) == pattern:
                        yield end - length, end, items
                step = 1
            end += step


def _searches(rows: list) -> list[PatternSearch]:
    by_length: dict[int, dict] = defaultdict(dict)
    for row in rows:
        pattern = tuple(bytes(row["words"]).split(b" "))
        by_length[len(pattern)][pattern] = list(row["items"])
    return [PatternSearch(n, patterns) for n, patterns in by_length.items()]


def _scan(texts: DataFrame, rows: list) -> DataFrame:
    """One pass over ``(key, row, text)`` for one bounded block of patterns."""
    sent = texts.sparkSession.sparkContext.broadcast(_searches(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = sent.value
        for batch in batches:
            counts, hits, found = [], [], []
            for text in batch.column(2):
                w = words(text)
                spans, items = [], set()
                for search in searches:
                    for start, end, of in search.find(w):
                        items.update(of)
                        if spans and spans[-1]["start"] <= start <= spans[-1]["end"]:
                            spans[-1]["end"] = max(end, spans[-1]["end"])
                        else:
                            spans.append({"start": start, "end": end})
                counts.append(len(w))
                hits.append(spans)
                found.append(sorted(items))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)),
                 pa.array(found, pa.list_(pa.string()))], ["key", "row", "n_words", "hits", "items"])

    return texts.mapInArrow(run, f"key {texts.schema['key'].dataType.simpleString()}, row long, {FOUND}")


def _find(docs: DataFrame, key: Column, benchmark: DataFrame) -> DataFrame:
    """``(key, n_words, n_hit, items)`` of every row of ``docs``."""
    texts = docs.select(key.alias("key"), F.monotonically_increasing_id().alias("row"), "text")
    windows = materialize(item_windows(benchmark), "benchmark-windows")
    blocks = -(-windows.count() // PATTERNS_AT_ONCE)
    if blocks <= 1:
        found = _scan(texts, windows.collect())
    else:
        texts = materialize(texts, "numbered-texts")
        passes = [materialize(_scan(texts, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i).collect()),
                              "benchmark-hits") for i in range(blocks)]
        found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        F.sort_array("hits"), F.struct(zero.alias("n"), zero.alias("end")),
        lambda s, h: F.struct((s["n"] + F.greatest(zero, h["end"] - F.greatest(h["start"], s["end"]))).alias("n"),
                              F.greatest(h["end"], s["end"]).alias("end")), lambda s: s["n"])
    return found.select("key", "n_words", covered.alias("n_hit"), F.sort_array("items").alias("items"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: words of each document inside benchmark windows, and whose."""
    return _find(docs, F.col("doc_id").cast("long"), benchmark).withColumnRenamed("key", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with the columns they came with.

    The text alone decides, so its digest finds the rows again, with or without a doc_id.
    """
    hit = _find(docs, F.sha2("text", 256), benchmark).where("n_hit > 0").select("key").distinct()
    return docs.join(hit, F.sha2(docs["text"], 256) == hit["key"], "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words inside benchmark windows and the items they are from."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
