"""Quality rules against a plain-Python evaluation of the same rules."""

from __future__ import annotations

import decimal
import re

import pytest

from ferry.operators import quality as Q
from ferry.plans import quality as QP
from ferry.plans.staging import staging_tables


def _py_violation(rule, value, is_text):
    t = rule.rule_type.lower()
    if t == "required":
        return value is None or (is_text and value == "")
    if value is None:
        return False
    if t == "range":
        v = decimal.Decimal(str(value)) if isinstance(value, (decimal.Decimal, int)) else value
        lo = decimal.Decimal(repr(rule.min_value)) if rule.min_value is not None else None
        hi = decimal.Decimal(repr(rule.max_value)) if rule.max_value is not None else None
        return (lo is not None and v < lo) or (hi is not None and v > hi)
    if t == "regex":
        return re.search(rule.pattern, str(value), re.IGNORECASE) is None
    if t == "enum":
        return str(value).lower() not in {a.lower() for a in rule.allowed_values}
    raise AssertionError(t)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rule_counts_match_plain_evaluation(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    tables = staging_tables(spark, data_dir)
    rules = Q.load_rules(spark.read.parquet(f"{data_dir}/quality_rules.parquet"))
    invalid = Q.validate(spark, rules, tables)
    assert invalid == {15: "no bounds", 24: "unknown type", 25: "unknown column", 26: "bad pattern",
                       27: "empty list"}
    got = {r["rule_id"]: r["n_rows"] for r in Q.rule_counts(spark, rules, tables, invalid).collect()}
    pdfs = {k: v.collect() for k, v in tables.items()}
    for r in rules:
        if r.rule_id in invalid:
            continue
        df = tables[r.table_name.lower()]
        col = Q.resolve_column(df, r.column_name)
        is_text = dict(df.dtypes)[col] == "string"
        expected = sum(_py_violation(r, row[col], is_text) for row in pdfs[r.table_name.lower()])
        assert got[r.rule_id] == expected, r


def test_regex_dollar_only_matches_at_end(spark):
    df = spark.createDataFrame([("1234567890",), ("1234567890\n",), ("",), (None,)], "PHONE string")
    rule = Q.Rule(1, "t", "PHONE", "regex", None, None, None, "^[0-9]{10}$", None)
    assert Q.rule_counts(spark, [rule], {"t": df}).first()["n_rows"] == 2


def test_quarantine_splits_input(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    q = QP.quarantine_violations(spark, data_dir)
    tables = staging_tables(spark, data_dir)
    rules = Q.load_rules(spark.read.parquet(f"{data_dir}/quality_rules.parquet"))
    clean, quarantined = Q.quarantine(spark, tables["customers"], "customers", rules, tables)
    assert clean.count() + q.count() == tables["customers"].count()
    assert all(r["failed_rules"] == sorted(set(r["failed_rules"])) for r in q.collect())
