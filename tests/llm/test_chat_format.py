"""Formatted chats: exact round trips, placeholders, attachments and the loss mask."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.llm.chat_format import PART, format_chats, full_text, learned_texts, read_turns

SCHEMA = f"conv_id long, turn int, role string, parts array<{PART}>, segments string"


def text(value):
    return ("text", value, None, None, None, None, None)


def formatted(spark, rows):
    """The turns below are made up for these tests."""
    chats = format_chats(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    return {r["conv_id"]: r for r in chats.withColumn("text", full_text(F.col("segments"))).select(
        "*", read_turns(F.col("text")).alias("turns"), learned_texts(F.col("segments")).alias("learned")).collect()}


def test_typed_parts(spark):
    parts = [text("see "), ("image", None, "a.png", 57, 28, None, None), text("or"), ("audio", "x", "b.wav", None, None, 1.5, None),
             ("document", None, None, None, None, None, 2), ("image", None, "c.png", None, None, None, None), ("film", "plain", None, None, None, None, None)]
    row = formatted(spark, [(1, 0, "user", parts), (1, 1, "assistant", [text("fine")])])[1]
    assert row["text"] == ("<|im_start|>user<|im_sep|>see <|image|>or<|audio|><|document|><|image|>plain<|im_end|>\n"
                           "<|im_start|>assistant<|im_sep|>fine<|im_end|>\n")
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "", 512), ("image", "c.png", 0)]
    assert row["attachment_tokens"] == 553 and row["learned"] == ["fine"]
    assert [p["type"] for p in row["turns"][0]["parts"]] == ["text", "image", "text", "audio", "document", "image", "text"]


def test_odd_rows(spark):
    rows = [(None, 2, None, None), (None, 1, "user", []), (None, None, "user", [text(None)]), (7, 0, "assistant", [text("a" * 300_000)]), (7, 0, "assistant", [text("a" * 300_000)])]
    found = formatted(spark, rows)
    assert [t["role"] for t in found[None]["turns"]] == ["user", "user", ""] and found[None]["n_turns"] == 3
    assert "".join(found[7]["learned"]) == "a" * 600_000
    assert formatted(spark, []) == {}


pieces = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|text|>", "<|image|>", ">", "\n", "é", "a"]), max_size=6).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(pieces, st.lists(pieces, min_size=1, max_size=3)), min_size=1, max_size=4), min_size=20, max_size=20))
def test_any_text_comes_back(spark, chats):
    """Control strings cannot be forged, not even across the border of two parts."""
    found = formatted(spark, [(i, k, role, [text(t) for t in texts]) for i, turns in enumerate(chats) for k, (role, texts) in enumerate(turns)])
    for i, turns in enumerate(chats):
        assert [(t["role"], [p["text"] for p in t["parts"]]) for t in found[i]["turns"]] == [(r, [t for t in texts if t]) for r, texts in turns]
