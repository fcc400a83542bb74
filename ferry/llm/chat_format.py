"""Chat formatting: conversations with text, image, audio and document parts as training texts.

A turn consists of typed parts.  Each kind of part has a visitor that says what the part
puts into the text and what it records: text stays text, every other kind becomes a
placeholder, and its reference and the number of tokens it expands to go into the list of
attachments, in the order of the placeholders.

A turn is written ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line break.  Control
strings inside roles and texts are escaped: ``<|`` gets a backslash between its characters,
and one more if there are some already, so ``read_turns`` restores every text exactly.

Turns are ordered by turn number (null first), then role and content; repeated rows are
repeated turns.  Null roles, texts, references and sizes count as empty, a null or empty
list of parts is an empty turn, and a part of unknown kind counts as text.  Turns without a
conversation id form one conversation.  A conversation is one training example and
becomes one row, so it has to fit into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
START, SEPARATOR, END, NEXT_TEXT = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|text|>"
IMAGE_PATCH = 28  # pixels of a square image patch, which is one token
AUDIO_RATE = 25  # tokens for each second
PAGE_TOKENS = 256


def text_part(text: Column) -> Column:
    """A text as a ``PART``."""
    return F.struct(F.lit("text").alias("type"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))])


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` restores it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _patches(pixels: Column) -> Column:
    return F.ceil(F.coalesce(pixels, F.lit(0)) / IMAGE_PATCH)


# The tokens that an attachment of each kind expands to.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: _patches(p["width"]) * _patches(p["height"]),
    "audio": lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * AUDIO_RATE),
    "document": lambda p: F.coalesce(p["pages"], F.lit(0)) * PAGE_TOKENS,
}


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))


def content(parts: Column) -> Column:
    """What the parts put into the text; two texts in a row are kept apart by a control string."""

    def visit(part: Column, at: Column) -> Column:
        after_text = (at > 0) & _is_text(F.get(parts, at - 1))
        text = F.concat(F.when(after_text, NEXT_TEXT).otherwise(""), escape(part["text"]))
        return F.when(_is_text(part), text).otherwise(F.concat(F.lit("<|"), part["type"], F.lit("|>")))

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), visit), "")


def attachments(parts: Column) -> Column:
    """Kind, reference and expanded token count of all parts that aren't text."""

    def visit(part: Column) -> Column:
        tokens = F.lit(0).cast("long")
        for kind, count in ATTACHMENTS.items():
            tokens = F.when(part["type"] == kind, count(part).cast("long")).otherwise(tokens)
        return F.struct(part["type"].alias("type"), F.coalesce(part["ref"], F.lit("")).alias("ref"), tokens.alias("tokens"))

    others = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: ~_is_text(p))
    return F.transform(others, visit)


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """One training text for each conversation; ``parts`` is an array of ``PART``.

    Returns the key, n_turns, segments (pieces of the text in order, with ``loss`` true for what
    the role ``learn`` says), attachments and attachment_tokens.  ``full_text`` joins the segments.
    """
    said = turns.select(F.col(key), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), content(F.col(parts)).alias("content"),
        attachments(F.col(parts)).alias("attachments")).alias("_turn"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    whole = said.groupBy(key).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    return whole.select(
        key, F.size("_turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("_turns", lambda t: F.array(
            segment(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), no),
            segment(t["content"], t["role"] == learn), segment(F.lit(END), no)))).alias("segments"),
        F.flatten(F.transform("_turns", lambda t: t["attachments"])).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def full_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_parts(text: Column) -> Column:
    """The parts of a turn's content in order, as structs of type and text; empty content has none."""
    kinds = "|".join(ATTACHMENTS)
    pieces = F.split(text, rf"<\|text\|>|(?=<\|(?:{kinds})\|>)|(?<=<\|(?:{kinds})\|>)")
    kind = lambda p: F.regexp_extract(p, rf"^<\|({kinds})\|>$", 1)
    read = F.transform(pieces, lambda p: F.struct(
        F.when(kind(p) == "", "text").otherwise(kind(p)).alias("type"),
        F.when(kind(p) == "", unescape(p)).otherwise("").alias("text")))
    return F.filter(read, lambda p: (p["type"] != "text") | (p["text"] != ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation in order, as structs of role and parts."""
    written = F.filter(F.split(text, F.lit(r"<\|im_end\|>\n")), lambda t: t != "")

    def read(turn: Column) -> Column:
        halves = F.split(turn, F.lit(r"<\|im_sep\|>"))
        return F.struct(unescape(F.substr(halves[0], F.lit(len(START) + 1))).alias("role"), read_parts(halves[1]).alias("parts"))

    return F.transform(written, read)


def learned_texts(segments: Column) -> Column:
    """The texts that count for the loss, in order, as they were said; attachments stay placeholders."""
    said = lambda text: F.array_join(F.transform(F.split(text, F.lit(r"<\|text\|>")), unescape), "")
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: said(s["text"]))
