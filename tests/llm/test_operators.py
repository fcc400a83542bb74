"""The corpus operators against plain Python on small, made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ferry.llm.decontamination import benchmark_hits, remove_contaminated
from ferry.llm.jaccard_join import drop_near_copies, near_copies
from ferry.llm.license_notices import scan_licenses
from ferry.llm.personal_data import find_personal_data
from ferry.llm.quality_ranking import CUT_SCORE, score_quality, train_quality
from ferry.llm.samples import held_out
from ferry.llm.shuffle_shards import assign_shards
from ferry.llm.source_mix import mix_sources, repeat_to_mix
from ferry.llm.spot_signatures import (fingerprint_documents, least_differences, likeness, near_fingerprints, signature_sets, sketch,
                                       with_next_row)
from ferry.llm.toxic_spans import tag_toxic_spans, train_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, score string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: null and empty texts, no words, copies, a repeated row, a null key and source."""
    base = prose(1, 100)
    near = base.rsplit(" ", 2)[0] + " new words"
    return [(1, base, "a", "x"), (2, base, "a", None), (3, near, None, "x"), (4, None, "b", "x"), (5, "", "b", "x"), (6, "!!", "b", "x"),
            (7, prose(2, 3000), "a", "x"), (8, prose(3, 4), "c", "x"), (8, prose(3, 4), "c", "x"), (None, prose(4, 30), "c", "x"), (9, base.upper(), "a", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_even(docs, none, rows):
    out = assign_shards(docs, 3).collect()
    by_shard = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(3)}
    assert sum(map(len, by_shard.values())) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sorted(map(str, assign_shards(docs, 3).collect())) == sorted(map(str, out))
    assert assign_shards(none, 3).count() == 0


def test_mix_reaches_targets(spark, docs, none, rows):
    many = spark.createDataFrame([(i, prose(i, 10), "abc"[i % 3], "x") for i in range(900)], SCHEMA)
    sums = {r["source"]: r for r in mix_sources(many).groupBy("source", "target").sum("taken").collect()}
    assert all(abs(r["sum(taken)"] - r["target"]) <= 20 for r in sums.values())
    assert sums["a"]["target"] == pytest.approx(9000 * 5 / 8) and sums["c"]["target"] == pytest.approx(9000 / 8)
    out = mix_sources(docs).collect()
    assert len(out) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in out)
    assert mix_sources(none).count() == 0


def test_mixed_rows_keep_null_and_repeated_keys(spark):
    # One source: every row is taken once, whatever its key.
    made = [(None, "one two", "a", "x"), (None, "three", "a", "y"), (1, "four", "a", "x"), (1, "four", "a", "y"), (1, "five", "a", None),
            (2, "six", "a", "x")]
    out = repeat_to_mix(spark.createDataFrame(made, SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "score"]
    assert sorted(map(str, out.collect())) == sorted(map(str, spark.createDataFrame(made, SCHEMA).collect()))


def test_benchmark_passages(spark, docs, none):
    long = prose(7, 3000)  # no item words
    target = prose(2, 3000).split(" ")
    items = spark.createDataFrame([("p", "New, " + " ".join(target[501:517])), ("short", prose(3, 4)), ("empty", ""), (None, None),
                                   ("other", long[:200])], "item_id string, text string")
    hits = {r["doc_id"]: r for r in benchmark_hits(docs, items).collect()}
    assert (hits[7]["n_words"], hits[7]["n_hit"], hits[7]["items"]) == (3000, 16, ["p"])
    assert (hits[8]["n_hit"], hits[8]["items"]) == (4, ["short"])
    assert hits[1]["n_hit"] == hits[4]["n_words"] == hits[5]["n_words"] == 0
    assert {r["doc_id"] for r in remove_contaminated(docs, items).collect()} == {1, 2, 3, 4, 5, 6, 9, None}
    assert benchmark_hits(none, items).count() == 0 and benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_near_copies(docs, none):
    out = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert [out[i]["class_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 4, 6, 7, 8]
    assert out[1]["links"] == out[3]["links"] == 1 and out[7]["links"] == 0
    assert sorted(r["doc_id"] or 0 for r in drop_near_copies(docs).collect()) == [0, 1, 4, 6, 7, 8, 9]
    assert near_copies(none).count() == 0


def test_near_copies_of_repeated_keys(spark):
    base, other = prose(11, 100), prose(12, 100)
    near, near_other = (t.rsplit(" ", 2)[0] + " new words" for t in (base, other))
    repeated = spark.createDataFrame([(1, base), (1, base), (2, near), (3, prose(13, 50))], "doc_id long, text string")
    assert sorted((r["doc_id"], r["class_id"], r["links"]) for r in near_copies(repeated).collect()) == [
        (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert sorted(r["doc_id"] for r in drop_near_copies(repeated).collect()) == [1, 3]
    two_texts = spark.createDataFrame([(5, base), (5, other), (6, near), (7, near_other)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["class_id"], r["links"]) for r in near_copies(two_texts).collect()) == [
        (5, 5, 1), (5, 5, 1), (6, 5, 1), (7, 5, 1)]


def test_unlike_texts_under_one_key_and_texts_without_a_key(spark):
    """Every row is judged by its own text."""
    base, other, leaked = prose(21, 60), prose(22, 60), prose(23, 60)
    near = base.rsplit(" ", 1)[0] + " new"
    made = [(5, base, "a", "x"), (5, other, "a", "x"), (None, other, "b", "y"), (None, near, "a", "x"), (None, leaked, "a", "x"),
            (None, leaked, "a", "x"), (7, leaked + " end", "a", "x"), (None, None, "a", "x"), (None, None, "a", None)]
    docs = spark.createDataFrame(made, SCHEMA)
    kept = drop_near_copies(docs)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.where("text is not null").collect()) == sorted([(5, base), (5, other), (7, leaked + " end")])
    assert kept.where("text is null").count() == 1 and kept.columns == docs.columns
    items = spark.createDataFrame([("q", leaked[:150])], "item_id string, text string")
    clean = remove_contaminated(docs.union(spark.createDataFrame([(7, "harmless", "a", "x")], SCHEMA)), items).collect()
    assert sorted(r["text"] or "" for r in clean) == sorted(["", "", base, other, other, near, "harmless"])


def test_near_copies_are_found_as_a_plain_comparison_finds_them(spark):
    """Documents with more and more changed words: every pair at 0.8 or above is linked."""
    def shingles(text):
        words = text.split(" ")
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    texts = []
    for family in range(12):
        words = prose(family + 50, 240).split(" ")
        for changes in range(10):
            draw = random.Random(family * 10 + changes)
            edited = list(words)
            for _ in range(changes):
                edited[draw.randrange(240)] = "changed"
            texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in {frozenset(x) for x in sets} - {frozenset(a)}) for a in sets]
    got = {r["doc_id"]: r["links"] for r in near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sum(want) > 200 and sum(got.values()) >= 0.99 * sum(want) and all(got[i] <= n for i, n in enumerate(want))


def test_license_notices(spark, none):
    texts = ["All  rights reserved. CC-BY x", "licensed, under THE apache\nlicense version 2.0", None, "", "by cc", "the license version"]
    out = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (out[0]["n_base"], out[0]["first_word"], out[0]["last_word"], out[0]["labels"]) == (2, 0, 3, ["cc-by", "reserved"])
    assert (out[1]["labels"], out[1]["score"]) == (["apache-2.0"], 1.0)
    assert all(out[i]["labels"] == [] and out[i]["score"] == 0 for i in (2, 3, 4, 5))
    assert scan_licenses(none).count() == 0


def test_personal_data(spark, none):
    # Invented addresses, numbers and a made-up credential.
    texts = ["é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1", '+1 (017) 555-7713, 4111 1111 1111 1111', 'token = "0123456789abcdef0123456789abcdef"', None, ""]
    out = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in out[0]["email"]] == [(2, 7), (7, 13)]
    assert [tuple(s) for s in out[0]["ip"]] == [(14, 21)]
    assert [tuple(s) for s in out[1]["phone"]] == [(0, 17)] and [tuple(s) for s in out[1]["card"]] == [(19, 38)]
    assert [tuple(s) for s in out[2]["secret"]] == [(9, 41)]
    assert not out[3]["email"] and not out[4]["secret"] and find_personal_data(none).count() == 0


def test_short_credentials_and_long_lists_of_numbers(spark):
    """The credentials are invented.  Twice as many numbers take about twice as long."""
    texts = ['password = "Winter2024"', "token: abc123, other", "the key: simple words", 'secret="onlyletters" x', "auth = plain"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["secret"]] for r in find_personal_data(docs).collect()}
    assert [out[i] for i in range(5)] == [["Winter2024"], ["abc123"], [], ["onlyletters"], []]

    def seconds(n):
        text = " x ".join(str(i % 9000 + 10) for i in range(n))
        start = time.monotonic()
        assert not find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["card"]
        return time.monotonic() - start

    seconds(10)
    assert seconds(80_000) < 20


def test_fingerprints(docs, none, rows):
    out = fingerprint_documents(docs, partitions=3).collect()
    assert len(out) == len(rows) and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in out)
    own = {r["doc_id"]: r for r in out}
    assert own[1]["fingerprint"] == own[2]["fingerprint"] != own[7]["fingerprint"] and own[1]["near_next"] == 1
    assert own[7]["near_edited"] > 0.4 and own[4]["n_chars"] == 0
    assert fingerprint_documents(none).count() == 0


def test_texts_travel_compressed_to_their_successors(spark):
    # Made-up texts, some with the same key or none, that begin alike.
    made = [(None if i % 9 == 0 else i // 2, prose(1, 20) + prose(i, i % 11 * 40)) for i in range(60)] + [(7, None), (7, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(5)
    texts = [t or "" for _, t in sorted(made, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))]
    edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:] + texts[:1])]
    out = fingerprint_documents(docs, partitions=4).collect()
    assert sorted(r["edited_sha256"] for r in out) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    dealt = with_next_row(docs.fillna("", "text"), "doc_id", 4)
    assert "text" not in dealt.columns
    size, moved = dealt.agg(F.sum("size"), F.sum(F.octet_length("packed") + F.octet_length("start"))).first()
    assert moved < 0.7 * size


def test_sketches_rule_out_unlike_sets_only():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 32, 3000, np.uint32)
    sets = [np.unique(np.append(base[:n], draw.integers(0, 1 << 32, more, np.uint32))) for n in (1, 90, 130, 1000, 3000) for more in (0, 3, 40)]
    sets += [np.unique(draw.integers(0, 1 << 32, 1000, np.uint32))]
    a, b = np.triu_indices(len(sets), 1)
    least = least_differences([sketch(s) for s in sets], a, b)
    assert all(n <= len(np.setxor1d(sets[i], sets[j])) for i, j, n in zip(a, b, least))
    other = least_differences([sketch(sets[9]), sketch(sets[-1])], np.array([0]), np.array([1]))[0]
    assert other > (len(sets[9]) + len(sets[-1])) / 9  # more than two sets of similarity 0.8 differ by


def test_near_fingerprints_of_distant_documents(spark):
    texts = [prose(i % 20, 150 + i % 3) + " " + prose(i + 90, i % 7 * 4) for i in range(60)]
    sets = signature_sets(pa.array(texts))
    near = [[j for j in range(60) if likeness(sets[i], sets[j], 0.8)] for i in range(60)]
    out = {r["fingerprint"]: r for r in near_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, own in enumerate(sets):
        row = out.get(own.astype(">u4").tobytes().hex())
        others = {sets[j].tobytes() for j in near[i]} - {own.tobytes()}
        assert (row["links"] if row else 0) == len(others)
        assert not row or row["class_id"] <= min(near[i])
    assert any(r["links"] for r in out.values())


def test_classifiers_learn_labels(spark, docs, none, rows):
    # Made-up documents: "vile" marks toxic ones, symbols mark poor ones.
    texts = [prose(i, 40) + (" vile " if i % 5 == 0 else " ") + prose(i + 500, 40) + " $%$ %% $$ ##" * (10 * (i % 4 == 0)) for i in range(400)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    quality = train_quality(made, labels)
    assert all((r["score"] >= CUT_SCORE) == (r["doc_id"] % 4 != 0) for r in score_quality(made, quality).collect())
    toxic = train_spans(made, labels)
    for r in tag_toxic_spans(made, toxic).collect():
        assert [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] == ["vile"] * (r["doc_id"] % 5 == 0)
        assert (r["score"] >= 0.5) == (r["doc_id"] % 5 == 0)
    scored = score_quality(docs, quality)  # replaces the column named score
    assert scored.columns.count("score") == 1 and all(0 <= r["score"] <= 1 for r in scored.collect())
    assert len(tag_toxic_spans(docs, toxic).collect()) == len(rows) and score_quality(none, quality).count() == 0
    untrained = train_quality(made, labels.limit(0))
    assert all(r["score"] == pytest.approx(CUT_SCORE) for r in score_quality(made, untrained).collect())
    assert all(r["score"] < 0.5 for r in tag_toxic_spans(made, train_spans(made, labels.limit(0))).collect())


def test_quality_cut_does_not_depend_on_the_sample(spark):
    # Made-up documents: poor ones tend to hold more symbols, but the labels overlap.
    draw = random.Random(3)
    poor = [i % 8 == 0 for i in range(800)]
    texts = [prose(i, 40) + " $%" * max(0, round(draw.gauss(14 if p else 8, 3))) for i, p in enumerate(poor)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not p)) for i, p in enumerate(poor)], "doc_id long, quality int")
    known = made.where(~held_out(made["doc_id"]))
    n_poor = sum(poor[r["doc_id"]] for r in known.collect())
    scored = score_quality(known, train_quality(made, labels, most_of_a_label=60))
    assert scored.where(scored["score"] < CUT_SCORE).count() == n_poor
