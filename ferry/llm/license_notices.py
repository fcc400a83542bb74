"""Find license notices in documents.

Fixed phrases are found word for word.  Reworded notices are found by an exact
set-similarity join of text blocks with notice templates: a block matches when it holds
a given share of a template's distinct words.  Each template's words are ordered from
rare to common over the whole corpus.  A block that matches must hold one of the first
few, so only blocks with such a word are compared at all.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_columns import split_documents

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Wordings of public license notices, by SPDX-like label.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _phrase_places(words_: Column, phrases: dict[str, str]) -> Column:
    """(start, label) of every place where a phrase's words stand in a row."""
    places = []
    for label, phrase in phrases.items():
        own = phrase.split(" ")
        found = F.transform(
            F.filter(F.sequence(F.lit(1), F.size(words_)), lambda i: F.slice(words_, i, len(own)) == _texts(own)),
            lambda i: F.struct((i - 1).alias("start"), F.lit(label).alias("label")))
        possible = reduce(Column.__and__, [F.array_contains(words_, w) for w in own])
        places.append(F.when(possible, found).otherwise(F.array().cast("array<struct<start:int,label:string>>")))
    return F.concat(*places)


def _ordered(words_: set[str], counts: dict[str, int]) -> list[str]:
    """Words from rare to common; words equally frequent by name."""
    return sorted(words_, key=lambda w: (counts.get(w, 0), w))


def prefix_table(spark: SparkSession, templates: list[tuple[str, str]], counts: dict[str, int], containment: float) -> DataFrame:
    """The rarest words of each template, one row each.  A matching block holds at least one.

    Columns: word, earlier (the template's rarer words), own (all its words), needed (how many
    a block must hold) and label.
    """
    rows = []
    for label, template in templates:
        own = _ordered(set(template.split(" ")), counts)
        needed = math.ceil(containment * len(own) - 1e-9)
        rows += [F.struct(F.lit(own[i]).alias("word"), _texts(own[:i]).alias("earlier"), _texts(own).alias("own"),
                          F.lit(needed).alias("needed"), F.lit(label).alias("label")) for i in range(len(own) - needed + 1)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def may_match(block: Column, word: Column) -> Column:
    """Whether a block and a template that share ``word`` can share enough words.

    Both are in the same order.  Length filter: the block has as many words as needed.
    Positional filter: so it has from ``word`` on, as a pair is compared at its first common
    word only.
    """
    from_word = F.size(block) - F.array_position(block, word) + 1
    return (F.size(block) >= F.col("needed")) & (from_word >= F.col("needed")) & ~F.arrays_overlap(block, F.col("earlier"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None,
                  containment: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of each document.

    Returns ``key``, n_words, n_base (places of phrases), first_word and last_word (their
    smallest and largest start; null without any), base_labels and labels (sorted arrays),
    and score: 1 with a phrase, else the largest containment of a matching template, else 0.

    Blocks are runs of words three times as long as the longest template, starting one such
    length apart.  A notice is thus found wherever it stands, even with as many words inserted
    as the longest template has.  Null and empty texts have no words and no labels, and an
    empty table gives an empty result.  Rows equal in key and text are one document.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    split_docs = split_documents(docs, key, text)
    vocabulary = {w for _, t in templates for w in t.split(" ")}
    counts = dict(split_docs.select(F.explode(F.array_intersect("w", _texts(sorted(vocabulary)))).alias("word"))
                  .groupBy("word").count().collect())
    prefixes = prefix_table(docs.sparkSession, templates, counts, containment)
    limits = prefixes.agg(F.collect_set("word").alias("words"), F.min("needed").alias("least")).first()
    probes = _texts(_ordered(set(limits["words"]), counts))

    # Only template words can be shared, so a block is its template words from rare to common.
    step = max(len(t.split(" ")) for _, t in templates)
    blocks = F.when(F.arrays_overlap("w", probes), F.filter(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w"), F.lit(1)), F.lit(step)),
        lambda i: F.array_intersect(_texts(_ordered(vocabulary, counts)), F.slice("w", i, 3 * step))),
        lambda block: F.size(block) >= limits["least"]))
    found = split_docs.select(key, "_text", F.size("w").cast("long").alias("n_words"),
                              _phrase_places(F.col("w"), phrases).alias("places"), blocks.alias("blocks"))
    summed = found.select(
        key, "_text", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.coalesce("places.label", F.array().cast("array<string>")))).alias("base_labels"), "blocks")
    tokens = summed.select("*", F.explode_outer("blocks").alias("block")).drop("blocks").select(
        "*", F.explode_outer(F.array_intersect("block", probes)).alias("word"))
    shared = F.size(F.array_intersect("block", "own"))
    matched = F.when(may_match(F.col("block"), F.col("word")), shared >= F.col("needed"))
    compared = tokens.join(F.broadcast(prefixes), "word", "left").withColumn("matched", F.coalesce(matched, F.lit(False)))
    base = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    return (
        compared.groupBy(key, "_text").agg(
            F.max(F.struct(*base)).alias("base"), F.collect_set(F.when(F.col("matched"), F.col("label"))).alias("more"),
            F.max(F.when(F.col("matched"), shared / F.size("own"))).alias("reached"))
        .select(key, "base.*", F.array_sort(F.array_union("base.base_labels", "more")).alias("labels"),
                F.when(F.col("base.n_base") > 0, 1.0).otherwise(F.coalesce("reached", F.lit(0.0))).alias("score"))
    )
