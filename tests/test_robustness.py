"""Odd rules and reports must not stop a run."""

from __future__ import annotations

import datetime as dt

from ferry.operators.audit import parse_reports
from ferry.operators.quality import Rule, load_rules, violation


def test_range_rules_on_text_and_dates(spark):
    df = spark.createDataFrame([("5", dt.date(2020, 1, 1)), ("50", None), ("n/a", None), (None, None)], "t string, d date")
    rules = [Rule(1, "x", c, "range", None, None, 10.0, None, None) for c in ("t", "d")]
    broken = df.select(*[violation(r, df) for r in rules]).collect()
    assert [tuple(r) for r in broken] == [(False, False), (True, False), (False, False), (False, False)]


def test_large_rule_sets_are_read(spark):
    rules = spark.range(5001).selectExpr(
        "id as rule_id", "'t' as table_name", "'c' as column_name", "'required' as rule_type", "cast(null as string) as msg",
        "cast(null as double) as min_value", "cast(null as double) as max_value", "cast(null as string) as pattern",
        "cast(null as array<string>) as allowed_values")
    assert len(load_rules(rules)) == 5001


def test_report_after_a_line_break_is_valid(spark):
    bodies = ['\n\t{"errors": []}\n', '{"errors": [', "[1]"]
    reports = spark.createDataFrame([(i, "p", dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
                                    "report_id long, report_path string, saved_at timestamp, body string")
    valid, quarantined = parse_reports(reports)
    assert [r["report_id"] for r in valid.collect()] == [0] and quarantined.count() == 2
