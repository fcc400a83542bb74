"""Phrase counts and collocations against a plain count of all phrases."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ferry.llm.phrase_stripes import count_phrases, rank_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", "abcdefghijklmnopqrstuvwxyz ")


def plain_counts(rows):
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        text = (text or "").translate(LOWER)
        for mark in ".,;:!?\x0b\x0c\r":
            text = text.replace(mark, "\n")
        for line in text.split("\n"):
            words = [w for w in line.split(" ") if w]
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return found


def plain_ranking(rows, least, most):
    out = []
    for lang, counts in plain_counts(rows).items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            around = [m for p, m in frequent.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if around and 100 * max(around) >= 50 * a:
                continue
            score, cut = min((1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        words = sum(c for p, c in counts.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, words, -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    common = "New York is big. the New\tYork mayor! a b a b a b a b\nStraße é New York"
    texts = [common] * 12 + ["x " * 30_000, "", None, " \t ", "..!", "in the end, in the end; in the\x0bend in the end"] * 2
    return [(i % 9 or None, text, (None, "en", "de")[i % 3 % (i + 1)], "clash", 5) for i, text in enumerate(texts)]


def test_collocations_match_a_plain_count(spark, rows):
    """Odd rows included: null ids, texts and languages, repeated rows and a very long text."""
    counts = count_phrases(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), least=3)
    for most in (2000, 2):
        assert sorted(map(tuple, rank_collocations(counts, most).collect())) == plain_ranking(rows, 3, most)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_019
    counts = spark.createDataFrame(
        [("en", "", "", "", 10 * big, 0), ("en", "", "a", "a", 2 * big, 1), ("en", "", "b", "b", 3 * big, 1), ("en", "a", "b", "a b", big, 2)],
        "lang string, prefix string, next string, phrase string, n long, size int")
    assert rank_collocations(counts).first()["score"] == 1000000 * big * big // (6 * big * big)


def test_empty_table(spark):
    counts = count_phrases(spark, spark.createDataFrame([], SCHEMA))
    assert counts.count() == 0 and rank_collocations(counts).count() == 0


def test_number_of_words(spark, rows):
    counts = count_phrases(spark, spark.createDataFrame(rows, SCHEMA), least=3)
    found = {r["lang"]: r["n"] for r in counts.where(F.col("size") == 0).collect()}
    assert found == {lang: sum(n for p, n in c.items() if len(p) == 1) for lang, c in plain_counts(rows).items()}
