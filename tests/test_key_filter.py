"""Splitting a table by the keys of another one, and merges that shuffle only what they replace."""

from __future__ import annotations
from ferry.operators.key_filter import split_by_keys
from tests.dbf_model import make_dbf


def test_no_matching_row_is_missed(spark):
    df = spark.range(-500, 20000).selectExpr("CAST(IF(id % 100 = 7, NULL, id) AS INT) AS k", "id AS v")
    keys = spark.range(-600, 400).selectExpr("IF(id = 5, NULL, id) AS k")  # of another type
    may_match, others = split_by_keys(df, keys, "k", 1_000_000)
    wanted = set(range(-500, 400)) - {5} - {v for v in range(-500, 400) if v % 100 == 7}
    found = [r["v"] for r in may_match.collect()]
    assert wanted <= set(found) and len(found) < len(wanted) + 10
    assert sorted(found + [r["v"] for r in others.collect()]) == list(range(-500, 20000))
    assert split_by_keys(df, keys.limit(0), "k", 0)[0].count() == 0
