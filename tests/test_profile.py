"""Normalization score edge cases and profiles."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ferry.operators import profile as P


def _score(spark, df):
    return P.nds_scores(P.column_stats(df, "t")).first()


def test_boolean_candidate_only_with_null(spark):
    rows = [(True,)] * 15 + [(False,)] * 15
    no_null = P.redundancy(P.column_stats(spark.createDataFrame(rows, "b boolean"), "t")).count()
    with_null = P.redundancy(P.column_stats(spark.createDataFrame(rows + [(None,)], "b boolean"), "t")).count()
    assert (no_null, with_null) == (0, 1)


def test_approx_distinct_counts_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("a",)], "c string")
    r = P.column_stats(df, "t", approx=True).first()
    assert r["distinct_values"] == 2


def test_functional_dependencies_brute_force(spark):
    rows = [(1, "x", "p"), (1, "x", "q"), (2, None, "p"), (2, None, "p"), (3, "y", None)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    got = {(r["lhs"], r["rhs"]) for r in P.functional_dependencies(df, "t").collect()}
    expected = set()
    cols = ["a", "b", "c"]
    for i, lhs in enumerate(cols):
        groups = {}
        for r in rows:
            groups.setdefault(r[i], []).append(r)
        if max(len(g) for g in groups.values()) < 2:
            continue
        for j, rhs in enumerate(cols):
            if i != j and all(len({r[j] for r in g}) == 1 for g in groups.values()):
                expected.add((lhs, rhs))
    assert got == expected


def test_key_candidates_brute_force(spark):
    from itertools import combinations
    rows = [(1, "a", 10), (1, "b", 10), (2, "a", 20), (2, "a", 20), (None, "c", 30)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    got = {tuple(r["columns"]) for r in P.key_candidates(df, "t").collect()}
    distinct = set(rows)
    unique = []
    for k in (1, 2, 3):
        for s in combinations(range(3), k):
            if any(set(u) <= set(s) for u in unique):
                continue
            if len({tuple(r[i] for i in s) for r in distinct}) == len(distinct):
                unique.append(s)
    assert got == {tuple("abc"[i] for i in s) for s in unique}


def test_key_candidates_plan_stays_small(spark, monkeypatch):
    # Made-up rows: "id" names each row but for one exact copy; a and b do so together.
    df = spark.range(400).selectExpr("id", "id % 20 AS a", "id div 20 AS b", "IF(id % 2 = 0, NULL, 'x') AS c",
                                     *[f"1 AS k{i}" for i in range(12)])
    df = df.union(df.filter("id = 7"))
    plans = []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: plans.append(len(self._jdf.queryExecution().analyzed().toString())) or collect(self))
    found = {(tuple(r["columns"]), r["size"]) for r in collect(P.key_candidates(df, "made_up"))}
    assert found == {(("id",), 1), (("a", "b"), 2)}
    assert max(plans) < 60_000
