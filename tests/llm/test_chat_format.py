"""Formatted conversations read back exactly. All chat turns are made up for the test."""

from pyspark.sql import functions as F

from marketlens.llm import chat_format as C


def test_turns_and_loss_text_read_back(spark):
    rows = [
        (1, 1, "assistant", "<|end|> \\|<|turn|>\nok \\"), (1, 0, "user", "say <|end|> |<"), (1, 2, None, None), (1, 3, "assistant", "😀<"),
        (2, None, "user", "a"), (2, None, "user", "a"), (None, 0, "assistant", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = C.format_conversations(turns).select("*", C.read_turns(F.col("formatted")).alias("read"), C.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r["conv_id"]: ([tuple(t) for t in r["read"]], r["learned"], r["n_turns"]) for r in made.collect()}
    assert got == {
        1: ([("user", rows[1][3]), ("assistant", rows[0][3]), ("", ""), ("assistant", "😀<")], rows[0][3] + "😀<", 4),
        2: ([("user", "a"), ("user", "a")], "", 2),
        None: ([("assistant", "x")], "x", 1),
    }
    assert C.format_conversations(turns.limit(0)).count() == 0


def test_parts_become_placeholders(spark):
    parts = [
        ("text", "look <", None, None, None, None, None), ("image", None, "s3://a.png", 56, 29, None, None),
        ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, None), ("text", "|turn|>", None, None, None, None, None),
    ]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{C.PART_TYPE}>")
    row = C.format_conversations(turns, parts=lambda t: t["parts"]).first()
    assert row["formatted"].startswith("<|turn|>user<|says|>look <<|image 1|><|audio 2|><|document 3|>\\|turn\\|><|end|>")
    assert [(a["placeholder"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("<|image 1|>", "s3://a.png", 4), ("<|audio 2|>", "b.wav", 25), ("<|document 3|>", "c.pdf", 0)]
    assert row["attachment_tokens"] == 29
