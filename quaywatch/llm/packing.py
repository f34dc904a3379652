"""Packing: tokenized documents cut into pieces that fill fixed-length training sequences.

Sum-of-squares packing decides online where a piece goes: among the fill levels
at which a sequence is open, it takes the one after which the sum of squared
counts of open sequences per level is smallest.  That keeps many different
levels available, so later pieces find a gap that they close exactly.  The
counts are one array indexed by level.

Each task packs the documents it reads, so no text or token is shuffled and a
lost task is redone alone.  What is still open at the end of a task is emptied
into as few sequences as possible by cutting its pieces, which leaves less than
one sequence of padding per task.

Defined results for odd rows: null or empty text is one end token; a document
longer than a sequence fills whole sequences and packs the rest; repeated rows
are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm.hashes import slices
from quaywatch.llm.words import CONTROL, ID_BYTES, WordIds, known_words
from quaywatch.sources.tables import read_table

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, token_ids binary")
#: Text encoded at a time: the more it is, the more words repeat in it.
ENCODED_BYTES = 1 << 25


class LevelPacker:
    """Sum-of-squares packing of pieces into sequences of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open sequences by fill level
        self.open: dict[int, list[list]] = {}       # level -> sequences, each a list of pieces

    def place(self, piece: tuple) -> list | None:
        """Put ``(doc_id, start, length, ...)`` into a sequence; returns the sequence once it is full."""
        n = piece[2]
        # Moving one sequence from level h to h + n changes the sum of squares by
        # 2 * (counts[h + n] - counts[h] + 1); full and new sequences have no level.
        gain = 1 - self.counts[: self.size - n + 1].astype(float)
        gain[: self.size - n] += self.counts[n: self.size]
        gain[self.counts[: self.size - n + 1] == 0] = np.inf
        gain[0] = self.counts[n] + 0.5 if n < self.size else -0.5
        gain[-1] -= 0.5
        level = int(np.argmin(gain))
        if level:
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        else:
            sequence = []
        sequence.append(piece)
        if level + n == self.size:
            return sequence
        self.counts[level + n] += 1
        self.open.setdefault(level + n, []).append(sequence)
        return None

    def rest(self) -> list[tuple]:
        """All pieces still in open sequences, fullest sequences first."""
        return [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]


def _words(texts: pa.StringArray) -> pa.ListArray:
    """The words of each text, A to Z in lower case.

    The tokenizer drops blanks and lowers all letters, but finds its control
    strings first, so a text that may hold one keeps its case.
    """
    texts = texts.fill_null("")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, CONTROL), texts, pc.ascii_lower(texts)))


def pack_task(batches: Iterator[pa.RecordBatch], word_ids: WordIds, size: int, end_id: int,
              first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one task; pieces carry their token ids as little-endian 32-bit values."""
    end = int(end_id).to_bytes(ID_BYTES, "little")
    packer, number = LevelPacker(size), first_sequence
    out: list[tuple] = []

    def emit(sequence: list[tuple]) -> None:
        nonlocal number
        offset = 0
        for doc_id, start, length, tokens, ids in sequence:
            out.append((doc_id, start, length, tokens, number, offset, ids))
            offset += length
        number += 1

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 7
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

    for batch in (part for whole in batches for part in slices(whole, 1, ENCODED_BYTES)):
        words = _words(batch.column(1))
        runs = word_ids.column_runs(words.values, words.offsets.to_numpy())
        for doc_id, run in zip(batch.column(0).to_pylist(), runs):
            ids = b"".join((run, end))
            tokens = len(ids) // ID_BYTES
            for start in range(0, tokens, size):
                length = min(size, tokens - start)
                full = packer.place((doc_id, start, length, tokens,
                                     ids[start * ID_BYTES: (start + length) * ID_BYTES]))
                if full:
                    emit(full)
            if len(out) > 2000:
                yield flush()
    sequence, room = [], size
    for doc_id, start, length, tokens, ids in packer.rest():
        while length:
            n = min(length, room)
            sequence.append((doc_id, start, n, tokens, ids[: n * ID_BYTES]))
            start, length, ids, room = start + n, length - n, ids[n * ID_BYTES:], room - n
            if not room:
                emit(sequence)
                sequence, room = [], size
    if sequence:
        emit(sequence)
    yield flush()


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents with their token ids and their place in a sequence.

    The tokenizer file (a few MB, whatever the corpus) is read once and sent to
    the tasks.  Assembling a sequence is joining its pieces by ``offset``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        return pack_task(batches, known_words(tokenizer.value), size, end_id, task.partitionId() << 36)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with the checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
