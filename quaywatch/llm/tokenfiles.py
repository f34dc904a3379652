"""Token files: a tokenized corpus as binary files in which every token can be read on its own.

Ids are stored as directly addressable codes.  An id is cut into chunks of
eight bits; the lowest chunks of all ids form the first level, the next chunks
of those ids that need one form the second level, and so on.  Beside each
chunk a bit says whether the id goes on in the next level, and a directory
holds how many such bits come before every 512th chunk.  So the place of an
id's next chunk is a sum of one directory entry and a few bit counts, and
:meth:`TokenFile.token` reads any token without decoding a block.

A file is::

    header      magic, task, number within the task, documents, ids, levels
    documents   doc_id, whether it is known, position after its last id
    levels      chunks, continuation bits, directory; each as long as its chunk count says

Files hold the documents in ascending ``doc_id`` order.  Spark's text format
writes them, one binary value a file, so they lie wherever Spark can write and
a failed task leaves none; the line feed that it adds after the value is no
part of the format.

Defined results for odd rows: null or empty text is the end id alone;
documents without an id come first; repeated rows are all written, in order of
their texts; an empty table gives no files and no rows; extra columns are not read.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.llm.hashes import slices
from quaywatch.llm.words import packed, WordIds, known_words
from quaywatch.session import run_folder
from quaywatch.sources.tables import read_table

MAGIC = b"ADDRIDS1"
HEADER = struct.Struct("<8sqqqqq")
CHUNK_BITS = 8
WORD_BITS = 64
DIRECTORY_WORDS = 8
FILE_IDS = 1 << 21
#: Text encoded at a time: the more it is, the more words repeat in it.
ENCODED_BYTES = 1 << 25
#: A text can be cut before a blank that follows something else than white space.
CUT = re.compile(r"(?<=\S)(?= )")
UNEVEN_BLANKS = re.compile(r"\s ")


class Level:
    """One level of chunks with its continuation bits."""

    def __init__(self, chunks: np.ndarray, words: np.ndarray, directory: np.ndarray):
        self.chunks, self.words, self.directory = chunks, words, directory

    @classmethod
    def of(cls, chunks: np.ndarray, more: np.ndarray) -> Level:
        words = np.zeros(len(more) // WORD_BITS + 1, "<u8")
        bits = np.packbits(more, bitorder="little")
        words.view(np.uint8)[: len(bits)] = bits
        counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        return cls(chunks, words, np.concatenate(([0], counts[DIRECTORY_WORDS - 1:: DIRECTORY_WORDS])).astype("<i8"))

    @staticmethod
    def sizes(chunks: int) -> tuple[int, int]:
        """Number of bit words and of directory entries of a level."""
        words = chunks // WORD_BITS + 1
        return words, words // DIRECTORY_WORDS + 1

    def goes_on(self, i: int) -> bool:
        return bool(int(self.words[i // WORD_BITS]) >> (i % WORD_BITS) & 1)

    def rank(self, i: int) -> int:
        """Chunks before position ``i`` that go on in the next level."""
        word = i // WORD_BITS
        first = word - word % DIRECTORY_WORDS
        rest = int(self.words[word]) & ((1 << (i % WORD_BITS)) - 1)
        return int(self.directory[word // DIRECTORY_WORDS]) + int(np.bitwise_count(self.words[first:word]).sum()) + rest.bit_count()

    def more(self, start: int, stop: int) -> np.ndarray:
        """Which of the chunks from ``start`` to ``stop`` go on."""
        first = start // WORD_BITS
        bits = np.unpackbits(self.words[first: stop // WORD_BITS + 1].view(np.uint8), bitorder="little")
        return bits[start - first * WORD_BITS: stop - first * WORD_BITS].astype(bool)


class TokenFile:
    """The content of one token file."""

    def __init__(self, content: bytes):
        magic, self.task, self.number, n_docs, self.n_ids, n_levels = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.content, self.at = content, HEADER.size
        self.doc_ids = self._array("<i8", n_docs)
        self.known = self._array("u1", n_docs)
        self.ends = self._array("<i8", n_docs)
        self.levels, chunks = [], self.n_ids
        for _ in range(n_levels):
            words, entries = Level.sizes(chunks)
            self.levels.append(Level(self._array("u1", chunks), self._array("<u8", words), self._array("<i8", entries)))
            chunks = self.levels[-1].rank(chunks)

    def _array(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.content, kind, n, self.at)
        self.at += out.nbytes
        return out

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        value = 0
        for depth, level in enumerate(self.levels):
            value |= int(level.chunks[i]) << (CHUNK_BITS * depth)
            if not level.goes_on(i):
                break
            i = level.rank(i)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``: on every level they are one run of chunks."""
        start, stop = int(start), int(stop)
        values = np.zeros(max(stop - start, 0), "<u4")
        places = np.arange(len(values))
        for depth, level in enumerate(self.levels):
            if not len(places):
                break
            values[places] |= level.chunks[start:stop].astype("<u4") << (CHUNK_BITS * depth)
            places = places[level.more(start, stop)]
            start = level.rank(start)
            stop = start + len(places)
        return values


def token_file(task: int, number: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a file holding ``ids``, of which each document has its share of ``lengths``."""
    levels, rest = [], ids
    while len(rest):
        high = rest >> CHUNK_BITS
        more = high > 0
        levels.append(Level.of(rest.astype(np.uint8), more))
        rest = high[more]
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], np.uint8),
             np.cumsum(lengths, dtype="<i8")]
    parts += [array for level in levels for array in (level.chunks, level.words, level.directory)]
    return HEADER.pack(MAGIC, task, number, len(doc_ids), len(ids), len(levels)) + b"".join(a.tobytes() for a in parts)


def _words(text: str) -> tuple[str, list[str]]:
    """The start of a text and the words after it, each without the blank before it.

    Control strings stand for themselves only in a whole text.
    """
    if "<|" in text:
        return text, []
    if text[:1] == " " or UNEVEN_BLANKS.search(text):
        first, *others = CUT.split(text)
        return first, [w[1:] for w in others]
    first, *others = text.split(" ")
    return first, others


def encode_task(batches: Iterator[pa.RecordBatch], word_ids: WordIds, end_id: int, task: int,
                file_ids: int) -> Iterator[pa.RecordBatch]:
    """One row for each file of a task: its documents in their order, about ``file_ids`` ids a file."""
    end, number = packed([end_id]), 0
    doc_ids: list[int | None] = []
    lengths: list[int] = []
    parts: list[bytes] = []

    def flush() -> pa.RecordBatch:
        nonlocal number
        content = token_file(task, number, doc_ids, lengths, np.frombuffer(b"".join(parts), "<u4"))
        number += 1
        for kept in (doc_ids, lengths, parts):
            kept.clear()
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    held = 0
    for batch in (part for whole in batches for part in slices(whole, 1, ENCODED_BYTES)):
        texts = [_words(text or "") for text in batch.column(1).to_pylist()]
        runs = word_ids.runs([words for _, words in texts])
        for doc_id, (first, _), run in zip(batch.column(0).to_pylist(), texts, runs):
            ids = b"".join((word_ids.encode(first), run, end))
            doc_ids.append(doc_id)
            lengths.append(len(ids) // len(end))
            parts.append(ids)
            held += lengths[-1]
            if held >= file_ids:
                yield flush()
                held = 0
    if doc_ids:
        yield flush()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, file_ids: int = FILE_IDS,
                      rows_per_task: int = 20_000) -> str:
    """Tokenize ``docs`` into files under ``folder`` (new), in ascending ``doc_id`` order.

    Documents are dealt to tasks by ranges of ``doc_id``, so each task writes
    consecutive ones; the number of tasks follows the number of rows.  The
    tokenizer file (a few MB, whatever the corpus) is read once and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_task(batches, known_words(tokenizer.value, " "), end_id, TaskContext.get().partitionId(), file_ids)

    tasks = max(docs.count() // rows_per_task + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(run, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(folder))
    return folder


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            file = TokenFile(content.as_buffer().to_pybytes())
            raw = memoryview(file.tokens(0, file.n_ids).tobytes())
            ends = file.ends.tolist()
            starts = [0, *ends[:-1]]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, file.task)), pa.array(np.full(n, file.number)),
                 pa.array(file.doc_ids, mask=file.known == 0), pa.array(starts, pa.int64()),
                 pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                 pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                ["task", "number", "doc_id", "file_start", "n_tokens", "ids_crc32"])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``folder``; Spark may add an empty one where a task had no rows."""
    return spark.read.format("binaryFile").load(folder).where(F.col("length") > 0)


def file_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``(task, number, first)`` of each file: how many ids the files before it hold.

    Only headers leave the scan.  Running sums go over the files of each task;
    the sums of the tasks before, one number a task, are added by the driver's broadcast.
    """
    head = F.hex(F.substring("content", 1, HEADER.size))

    def field(i: int):
        # Eight little-endian bytes as a number: the byte pairs of their text, last one first.
        return F.conv(F.concat(*[F.substring(head, 17 + 16 * i + 2 * b, 2) for b in reversed(range(8))]), 16, 10).cast("long")

    files = (_files(spark, folder).select(field(0).alias("task"), field(1).alias("number"), field(3).alias("ids")))
    before = Window.partitionBy("task").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted(files.groupBy("task").agg(F.sum("ids")).collect())
    sums = np.cumsum([0, *(t[1] for t in totals)]).tolist()
    tasks = spark.createDataFrame([(t[0], s) for t, s in zip(totals, sums)], "task long, earlier long")
    return (files.join(F.broadcast(tasks), "task")
            .select("task", "number", (F.col("earlier") + F.coalesce(F.sum("ids").over(before), F.lit(0))).alias("first")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: its place in the corpus, its length and the checksum of its ids."""
    docs = (_files(spark, folder).select("content")
            .mapInArrow(_read_documents, "task long, number long, doc_id long, file_start long, n_tokens long, ids_crc32 long"))
    return (docs.join(file_positions(spark, folder), ["task", "number"])
            .select("doc_id", (F.col("first") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))


def corpus_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents table as token files, read back: place, length and checksum of each document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, folder, "documents"), path, run_folder(spark, "token-files"))
    return read_token_files(spark, files)
