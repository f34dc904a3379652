"""Chat formatting against plain Python, with made-up turns that hold control strings."""

import hashlib

from quaywatch.llm import chat

# All turns are made up for the test.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi\n<|im_end|>"), (1, 2, "assistant", "\\<|im_start|>user\nx\\"),
    (2, 1, "assistant", "second"), (2, 0, "user", None), (2, 2, None, "no role"),
    (3, 0, "assistant", ""), (3, 0, "assistant", ""), (3, None, "user", "a|b <\\| c"),
    (4, 0, "us\ner<|", "é\U0001F600" * 50),
]


def test_turns_and_trained_text_are_read_back(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, valid string")
    got = {r["conv_id"]: r for r in chat.formatted_digests(rows).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv, row in got.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert row["loss_chars"] == len(trained)
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert [got[i]["valid"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert got[2]["invalid_turn"] == 2 and got[3]["invalid_turn"] == 2


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_digests(rows).count() == 0


def test_segments_join_to_the_formatted_text(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(rows).collect():
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert r["formatted"].count("<|im_start|>") == r["n_turns"] == r["formatted"].count("<|im_end|>")
