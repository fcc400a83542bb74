"""Saved report parsing: bad bodies quarantined, counts pulled from details."""

from __future__ import annotations

import datetime as dt
import json

from ferry.operators import audit as A

# Made-up run reports for the test; the second body is cut off on purpose.
GOOD = {
    "start_time": "2026-02-04T06:19:06.000000",
    "migration_stats": {"customers": {"rows": 5, "status": "INCREMENTAL_SYNC", "timestamp": "2026-02-04T06:19:07.5"}},
    "normalization_stats": {},
    "errors": [{"context": "X", "error": "boom", "time": "bad time"}],
    "data_quality_issues": [
        {"table": "customers", "type": "NDS_SCORE", "details": "Score: 60/100. Table is too wide (16 columns)."},
        {"table": "customers", "type": "MISSING_VALUE", "details": "Customer has no name (18 rows)"},
        {"table": "orders", "type": "DUPLICATE_PK", "details": "Found 7 duplicate IDs"},
        {"table": "orders", "type": "NDS_SCORE", "details": "no score here"},
    ],
}


def _reports(spark):
    rows = [(1, "/r/1.json", dt.datetime(2026, 2, 4), json.dumps(GOOD, indent=4)),
            (2, "/r/2.json", dt.datetime(2026, 2, 5), json.dumps(GOOD)[:40]),
            (3, "/r/3.json", dt.datetime(2026, 2, 6), "[1, 2]")]
    return spark.createDataFrame(rows, "report_id bigint, report_path string, saved_at timestamp_ntz, body string")


def test_bad_bodies_are_quarantined(spark):
    valid, bad = A.parse_reports(_reports(spark))
    assert [r["report_id"] for r in valid.collect()] == [1]
    assert sorted(r["report_id"] for r in bad.collect()) == [2, 3]


def test_only_single_objects_count(spark):
    """The texts are made up; all but the first four are no single JSON object."""
    good = ["{}", ' \n{"a": [1, {"b": "]}"}]}\n ', '{"a": 1}', '{"a": "x} y"}']
    bad = ["{}{}", "{} x", '{"a": 1}]', "{}}", "{}, {}", '{}, "b": 1', "{},", "[{}]", "1", "", "{", None, '{"a": 1} [', "{}]{"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r["t"] for r in rows.where(A.is_json_object(rows["t"])).collect()} == set(good)


def test_own_reports_list_normalized_tables(spark, tmp_path):
    store = A.AuditStore(str(tmp_path))
    run = store.new_run_id()
    store.append_normalization_stats(run, spark.createDataFrame([("cities", 4), ("orders_norm", 9)], "table string, rows bigint"))
    saved = store.save_report(run, A.now_text()).first()
    assert {t: s["rows"] for t, s in saved["normalization_stats"].items()} == {"cities": 4, "orders_norm": 9}
    assert saved["migration_stats"] == {} and saved["errors"] == []


def test_counts_and_scores(spark):
    valid, _ = A.parse_reports(_reports(spark))
    log = {r["seq"]: r["n"] for r in A.audit_log(valid).collect()}
    assert log == {0: 60, 1: 18, 2: 7, 3: None}
    board = A.scoreboard(valid).collect()
    assert [(r["seq"], r["score"], r["verdict"], r["level"]) for r in board] == [(0, 60, "Needs Normalization", "High")]
    errs = A.error_log(valid).collect()
    assert errs[0]["error_time"] is None
    s = A.run_summary(valid).first()
    assert (s["tables"], s["rows_read"], s["errors"], s["issues"], s["status"]) == (1, 5, 1, 4, "COMPLETED WITH ERRORS")
    st = A.load_stats(valid).first()
    assert st["logged_at"] == dt.datetime(2026, 2, 4, 6, 19, 7, 500000)


def test_normalization_stats_list_the_tables_of_each_run(spark):
    body = GOOD | {"normalization_stats": {"cities": {"rows": 4, "status": "OK", "timestamp": "2026-02-04T06:20:00"},
                                           "orders_norm": {"rows": 9, "status": "OK"}}}
    reports = _reports(spark).limit(0).union(spark.createDataFrame(
        [(7, "/r/7.json", dt.datetime(2026, 2, 4), "\n" + json.dumps(body) + "\n")], _reports(spark).schema))
    got = {tuple(r) for r in A.normalization_stats(A.parse_reports(reports)[0]).collect()}
    assert got == {(7, "cities", 4, "OK", dt.datetime(2026, 2, 4, 6, 20)), (7, "orders_norm", 9, "OK", None)}
