"""Token files: exact round trip, random access to any token, positions across files."""

import os
import zlib

import numpy as np
import pytest

from quaywatch.llm import tokenfiles
from quaywatch.llm.words import WordIds

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")
DOCS = "doc_id long, text string, task string, number string, content string"


def test_any_token_and_any_run():
    rng = np.random.default_rng(1)
    # Ids of one to four chunks, in runs that cross words and directory entries.
    ids = (rng.integers(0, 2**32, 5000) >> (rng.integers(0, 4, 5000) * 8)).astype("<u4")
    file = tokenfiles.TokenFile(tokenfiles.token_file(3, 1, [5, None, 9], [1000, 0, 4000], ids) + b"\n")
    assert (file.task, file.number, len(file.levels)) == (3, 1, 4)
    assert [file.token(i) for i in range(5000)] == ids.tolist()
    for start, stop in [(0, 5000), (0, 0), (63, 64), (511, 513), (4999, 5000), *np.sort(rng.integers(0, 5001, (40, 2)), axis=1)]:
        assert file.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file.token(5000)


@pytest.mark.parametrize("n", [1, 63, 64, 65, 512, 1024])
def test_lengths_at_word_and_directory_borders(n):
    ids = np.full(n, 70_000, "<u4")
    assert tokenfiles.TokenFile(tokenfiles.token_file(0, 0, [1], [n], ids)).tokens(0, n).tolist() == [70_000] * n


# Made up for the test: odd blanks, control strings, marks after letters, other scripts.
TEXTS = [None, "", " ", "  ", "\n", "a  b", "a   b ", " lead", "tail ", "x \n y", "x\n  y\t z  ", "one, two. Three! it's (four) 5%",
         "a <|endoftext|> b", "İstanbul ΣΑΣ,  x  y é \x1cb \x85 c", "日本語 text", "word," * 50, "a ,b .c ...", "don't won't 'll"]


@needs_tokenizer
def test_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    rng = np.random.default_rng(2)
    texts = TEXTS + [" ".join(f"Wörd{rng.integers(90)}," for _ in range(300)) for _ in range(30)]
    rows = [(7 * i - 40, t, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [(None, "no id", "x", "y", "z"), rows[3]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([tuple(None if v is None else int(v) if k == 0 else v for k, v in enumerate(r)) for r in rows], DOCS)
    folder = tokenfiles.write_token_files(docs, PATH, str(tmp_path / "ids"), file_ids=1000)
    got = tokenfiles.read_token_files(spark, folder).collect()
    start, want = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((None if doc_id is None else int(doc_id), start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


@needs_tokenizer
def test_marks_join_with_those_before_them():
    with open(PATH, encoding="utf-8") as f:
        ids = WordIds(f.read(), " ")
    stems = ["a)", "$$$", "5", "x.)", '"', "é", "don't", "x\ny", "日本", "\u0120", "\u00a0", "y\x85", ""]
    ids.learn(stems)
    ids.learn(s + marks for s in stems for marks in (",", ".", "...", "?!"))
    assert len(ids) > 4 * len(stems)
    for word, found in ids.items():
        # A stem that was only learned for its marks is listed too.
        assert found == ids.encode(" " + word), word


@needs_tokenizer
def test_empty_table(spark, tmp_path):
    folder = tokenfiles.write_token_files(spark.createDataFrame([], DOCS), PATH, str(tmp_path / "ids"))
    assert tokenfiles.read_token_files(spark, folder).collect() == []


@needs_tokenizer
def test_runs_encode_each_different_word_once(monkeypatch):
    with open(PATH, encoding="utf-8") as f:
        ids = WordIds(f.read(), " ")
    stems = ["a)", "$$$", "5", "x.)", '"', "é", "don't", "don'", "'", "x\ny", "\nx", "日本", "Ġ", " ", "y\x85", "×", "ɐ", ""]
    lists = [[s + marks for s in stems for marks in ("", ",", "...", "?!", ")_", "'s", "$'")], [], ["word", "word,", "word$$$"] * 500, [""]]
    want = [b"".join(ids.encode(" " + w) for w in words) for words in lists]
    encoded = []
    joined = ids._encode_joined
    monkeypatch.setattr(ids, "_encode_joined", lambda words: encoded.extend(words) or joined(words))
    assert [bytes(run) for run in ids.runs(lists)] == want
    assert encoded.count("word") == 1 and "word," not in encoded
    assert ids.runs([]) == [] and [bytes(r) for r in ids.runs([[], []])] == [b"", b""]
