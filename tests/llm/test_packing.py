"""Packing: every token in exactly one piece, sequences gapless and nearly full."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm import packing
from quaywatch.llm.words import known_words

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def texts():
    rng = np.random.default_rng(3)
    lengths = [*rng.integers(1, 300, 200), 3000, 2047, 2048]
    out = [" ".join(f"Wörd{rng.integers(500)} it's" for _ in range(n)) for n in lengths]
    # Made up for the test: control strings of the tokenizer, odd blanks and characters that change when lower-cased.
    return [None, "", " \n", "a <|endoftext|> B <|ENDOFTEXT|>", "İSTANBUL ΣΑΣ\u00a0x\u2003y e\u0301 A\u030a\x1cb", *out, out[0]]


def test_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    rows = texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, start string")
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(table.coalesce(2), PATH).collect():
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(rows):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(docs[i], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(p["token_ids"] for p in pieces), "<u4").tolist() == want
        at = 0
        for p in pieces:
            assert p["start"] == at and p["doc_tokens"] == len(want)
            at += p["length"]
    fills = []
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == at
            at += p["length"]
        fills.append(at)
    assert max(fills) <= 2048 and sum(f < 2048 for f in fills) <= 2


def test_sum_of_squares_choice():
    packer = packing.LevelPacker(10)
    rng = np.random.default_rng(0)
    for k in range(400):
        n = int(rng.integers(1, 10))
        before = packer.counts.copy()
        packer.place((k, 0, n))
        counts = packer.counts
        def cost(h):
            c = before.copy()
            if h:
                c[h] -= 1
            if h + n < 10:
                c[h + n] += 1
            return int((c ** 2).sum())
        brute = min(cost(h) for h in range(0, 11 - n) if h == 0 or before[h])
        assert int((counts ** 2).sum()) == brute


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_closing_marks_keep_to_the_marks_before_them():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    # Made up for the test: words that differ in their last marks only, and marks that close a control string.
    rows = ["a) b.) é!", "a), b.)., é!?, it's, 7, ,", "x<|endoftext|>, A<|startoftext|>) B."]
    batches = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([text])], ["doc_id", "text"]) for i, text in enumerate(rows)]
    with open(PATH, encoding="utf-8") as f:
        pieces = pa.Table.from_batches(packing.pack_task(iter(batches), known_words(f.read()), 2048, 1, 0)).to_pylist()
    got = {p["doc_id"]: np.frombuffer(p["token_ids"], "<u4").tolist() for p in pieces}
    assert got == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(rows)}
