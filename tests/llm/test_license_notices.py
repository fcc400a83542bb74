"""Reworded license notices: every position, and the filters of the search against all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ferry.llm.license_notices import TEMPLATES, may_match, prefix_table, scan_licenses

MOZILLA = dict(TEMPLATES)["mpl-2.0"].split(" ")


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()}


def test_inserted_words_at_every_position(spark):
    texts = []
    for inserted in (0, 4, 8, 17):
        for start in range(0, 60, 3):
            words = MOZILLA[:5] + [f"x{i}" for i in range(inserted)] + MOZILLA[5:]
            texts.append(" ".join([f"w{i}" for i in range(start)] + words + ["end"] * 40))
    found = labels(spark, texts)
    assert [i for i in range(len(texts)) if found[i] != ["mpl-2.0"]] == []


def test_search_equals_comparing_all_blocks(spark):
    draw, vocabulary = random.Random(4), sorted({w for _, t in TEMPLATES for w in t.split(" ")})
    texts = [None, "", "..."]
    for _ in range(60):
        words = draw.choice(TEMPLATES)[1].split(" ")
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice([*vocabulary, "other"])
        texts.append(" ".join(draw.choices([*vocabulary, "a", "b"], k=draw.randrange(70)) + words))
    step = max(len(t.split(" ")) for _, t in TEMPLATES)

    def expected(text):
        words = (text or "").replace(".", " ").split()
        blocks = [set(words[i:i + 3 * step]) for i in range(0, len(words), step)]
        return {label for label, t in TEMPLATES for b in blocks
                if len(b & set(t.split(" "))) >= math.ceil(0.9 * len(set(t.split(" "))) - 1e-9)}

    found = labels(spark, texts)
    phrases = {"cc-by", "reserved", "gpl"}
    assert [set(found[i]) - phrases for i in range(len(texts))] == [expected(t) - phrases for t in texts]


def test_position_rules_out_pairs(spark):
    """Four words are needed; both blocks have five, but one of them only three from the common word on."""
    prefixes = prefix_table(spark, [("t", "c d e f")], {w: i for i, w in enumerate("abcdef")}, 1.0)
    blocks = spark.createDataFrame([(1, list("abcde")), (2, list("bcdef"))], "id int, block array<string>")
    pairs = blocks.join(prefixes, F.array_contains("block", F.col("word")))
    assert [r["id"] for r in pairs.filter(may_match(F.col("block"), F.col("word"))).collect()] == [2]
