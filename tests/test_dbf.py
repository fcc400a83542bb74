"""dBASE framing and decoding: hand-made files and the landing tables against a
plain-Python reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ferry.operators import landing as L
from ferry.plans import landing as P
from ferry.sources import dbf
from tests import dbf_model as M

FIELDS = [("ID", "N", 6, 0), ("NAME", "C", 8, 0), ("", "C", 2, 0), ("AMT", "N", 8, 2),
          ("DT", "D", 8, 0), ("OK", "L", 1, 0), ("MEMO", "M", 10, 0)]
# Made-up records for the test, with the legacy oddities: tab, accented byte,
# lenient numbers, invalid dates, odd logicals.
RECORDS = [
    ["1", "A\tB", "zz", "1234", "20240115", "Y", "0000000042"],
    ["- 12", b"CAF\xe9", "zz", "-.5", "20240230", "f", ""],
    ["1,234", "  lead", "zz", "1.2.3", "2024", "?", "42"],
    ["12.6", "", "zz", "*****", "00000000", "t", ""],
    ["1E3", "x", "zz", "999999.999", "2O240101", "1", ""],
]


def _files(spark, blobs):
    rows = [(p, dt.datetime(2026, 1, 1, 0, 0, i), len(b), bytearray(b)) for i, (p, b) in enumerate(blobs)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


@pytest.fixture(scope="module")
def files(spark):
    good = M.make_dbf(FIELDS, RECORDS, deleted={2}, declared=9)
    cut = M.make_dbf(FIELDS, RECORDS[:2], end_marker=False, cut_last=5)
    padded = M.make_dbf(FIELDS, RECORDS[:1], version=0x30, header_padding=263)
    empty = M.make_dbf(FIELDS, [])
    return _files(spark, [
        ("/l/a/T1.DBF", good), ("/l/a/t2.dbf", cut), ("/l/b/T3.Dbf", padded), ("/l/b/empty.dbf", empty),
        ("/l/b/LOCK.DBF", b"\x03\x7e\x01\x05LOCK"), ("/l/b/T1.FPT", b"memo"), ("/l/b/x.dbf.bak", good),
    ])


def test_catalog_lists_dbf_in_any_case(files):
    rows = {r["path"]: r for r in dbf.catalog(files).collect()}
    assert set(rows) == {"/l/a/T1.DBF", "/l/a/t2.dbf", "/l/b/T3.Dbf", "/l/b/empty.dbf", "/l/b/LOCK.DBF"}
    assert rows["/l/a/T1.DBF"]["table_name"] == "t1" and rows["/l/a/T1.DBF"]["folder"] == "/l/a"


def test_schema_counts_nameless_width(files):
    rows = dbf.schema(files).filter(F.col("path") == "/l/a/T1.DBF").orderBy("ordinal").collect()
    assert [r["field_name"] for r in rows] == ["ID", "NAME", None, "AMT", "DT", "OK", "MEMO"]
    assert [r["rec_offset"] for r in rows] == [1, 7, 15, 17, 25, 33, 34]


def test_reconciliation(files):
    rows = {r["path"]: r for r in dbf.reconciliation(files).collect()}
    t1 = rows["/l/a/T1.DBF"]
    assert (t1["declared_count"], t1["full_records"], t1["deleted_records"], t1["live_records"],
            t1["tail_bytes"], t1["count_matches"]) == (9, 5, 1, 4, 1, False)
    assert rows["/l/a/t2.dbf"]["full_records"] == 1 and rows["/l/a/t2.dbf"]["tail_bytes"] > 0
    assert rows["/l/b/T3.Dbf"]["full_records"] == 1
    assert rows["/l/b/empty.dbf"]["full_records"] == 0
    assert rows["/l/b/LOCK.DBF"]["readable"] is False and rows["/l/b/LOCK.DBF"]["full_records"] is None


def test_clean_text_and_decoders(files):
    spec = L.TableSpec("t1", "t1", "ID", (("ID", "bigint"), ("NAME", "string"), ("AMT", "decimal(8,2)"),
                                          ("DT", "date"), ("OK", "boolean"), ("MEMO", "string")))
    hdr = dbf.headers(files).filter(F.col("table_name") == "t1")
    got = {r["_recno"]: r for r in L.decode_records(hdr, spec.columns).collect()}
    assert sorted(got) == [0, 1, 3, 4]
    assert got[0]["ID"] == 1 and got[0]["NAME"] == "AB" and got[0]["AMT"] == decimal.Decimal("1234.00")
    assert got[0]["DT"] == dt.date(2024, 1, 15) and got[0]["OK"] is True and got[0]["MEMO"] == "0000000042"
    assert got[1]["ID"] == -12 and got[1]["NAME"] == "CAF" and got[1]["AMT"] == decimal.Decimal("-0.50")
    assert got[1]["DT"] is None and got[1]["OK"] is False and got[1]["MEMO"] is None
    assert got[3]["ID"] == 13 and got[3]["NAME"] is None and got[3]["AMT"] == decimal.Decimal("0.00")
    assert got[3]["DT"] is None
    assert got[4]["ID"] == 13 and got[4]["AMT"] == decimal.Decimal("999999.90") and got[4]["DT"] is None and got[4]["OK"] is True


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_landing_files_match_plain_reading(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    files = spark.read.parquet(f"{data_dir}/landing_files.parquet")
    expected_scan, expected_text, expected_values = set(), set(), {}
    for row in files.collect():
        path, content = row["path"], bytes(row["content"])
        if not path.lower().endswith(".dbf") or len(content) < 32:
            continue
        for recno, deleted, texts, fields in M.records(content):
            expected_scan.add((path, recno, deleted))
            if deleted:
                continue
            for f in fields:
                if f["name"] is None:
                    continue
                t = texts[f["name"]]
                expected_text.add((path, recno, f["name"], t))
                if f["type"] == "N" and f["decimals"] == 0:
                    expected_values[(path, recno, f["name"])] = M.int_value(t)
                elif f["type"] == "N":
                    v = M.dec_value(t, f["decimals"])
                    digits = len(str(abs(v)).split(".")[0].lstrip("0")) if v is not None else 0
                    expected_values[(path, recno, f["name"])] = (
                        None if v is None or digits > f["width"] - f["decimals"] else float(v))
                elif f["type"] == "D":
                    expected_values[(path, recno, f["name"])] = M.date_value(t)
                elif f["type"] == "L":
                    expected_values[(path, recno, f["name"])] = M.bool_value(t)
    got_scan = {(r["path"], r["recno"], r["deleted"]) for r in dbf.scan(files).collect()}
    assert got_scan == expected_scan
    got_text = {(r["path"], r["recno"], r["field_name"], r["text"]) for r in P.clean_text(spark, data_dir).collect()}
    assert got_text == expected_text
    got = {}
    for job in (P.decode_integer, P.decode_decimal, P.decode_date, P.decode_logical):
        for r in job(spark, data_dir).collect():
            v = r["value"]
            got[(r["path"], r["recno"], r["field_name"])] = float(v) if isinstance(v, decimal.Decimal) else v
    assert got == expected_values


def test_landing_tables_keep_every_live_record(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    live = dbf.live_rows(spark.read.parquet(f"{data_dir}/landing_files.parquet"))
    for spec in L.ALL_SPECS:
        expected = live.filter(F.contains("table_name", F.lit(spec.match))).count()
        assert L.landing_table(spark.read.parquet(f"{data_dir}/landing_files.parquet"), spec).count() == expected


def test_sql_dump_text(files):
    from ferry.operators import export as X
    got = {(r["path"], r["stmt_no"]): r["text"] for r in X.statements(files, batch=3).collect()}
    assert got[("/l/a/T1.DBF", 0)] == (
        "CREATE TABLE IF NOT EXISTS `t1` (\n  `ID` INT NULL,\n  `NAME` VARCHAR(8) NULL,\n"
        "  `AMT` DECIMAL(8,2) NULL,\n  `DT` DATE NULL,\n  `OK` BOOLEAN NULL,\n  `MEMO` TEXT NULL\n);\n")
    head = "INSERT INTO `t1` (`ID`, `NAME`, `AMT`, `DT`, `OK`, `MEMO`) VALUES\n  "
    assert got[("/l/a/T1.DBF", 1)] == head + (
        "(1, 'AB', 1234.00, '2024-01-15', 1, '0000000042'),\n  (-12, 'CAF', -0.50, NULL, 0, NULL),\n"
        "  (13, NULL, 0.00, NULL, 1, NULL);\n")
    assert got[("/l/a/T1.DBF", 2)] == head + "(13, 'x', 999999.90, NULL, 1, NULL);\n"
    assert ("/l/b/empty.dbf", 1) not in got and ("/l/b/empty.dbf", 0) in got


def test_scan_is_the_same_across_chunk_and_group_sizes(spark, data_root, monkeypatch):
    # Tiny chunks and groups make every file span many chunks, most ending in a
    # partial group, so record numbering across both cuts is exercised.
    files = spark.read.parquet(f"{data_root}/sf0.001/landing_files.parquet")
    expected = set()
    for row in files.collect():
        path, content = row["path"], bytes(row["content"])
        if path.lower().endswith(".dbf") and len(content) >= 32:
            expected |= {(path, recno, deleted) for recno, deleted, _, _ in M.records(content)}
    for chunk_bytes, group_records in ((1000, 3), (4096, 1), (333, 7)):
        monkeypatch.setattr(dbf, "CHUNK_BYTES", chunk_bytes)
        monkeypatch.setattr(dbf, "GROUP_RECORDS", group_records)
        got = [(r["path"], r["recno"], r["deleted"]) for r in dbf.scan(files).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected


def test_fields_decode_by_their_own_definition(spark):
    # Made-up file whose fields differ from the wanted columns in scale, width and type.
    fields = [("A", "N", 10, 1), ("B", "N", 30, 0), ("C", "N", 6, 2), ("D", "D", 8, 0), ("E", "C", 8, 0), ("F", "N", 5, 1)]
    rows = [["12.34", "1234567890123456789012345", "0042", "20240229", "17", "2.5"], ["-0.05", "12-", "99999", "20230229", "x", "1,3"]]
    data = M.make_dbf(fields, rows)
    files = spark.createDataFrame([("/a/t.dbf", dt.datetime(2026, 1, 1), len(data), bytearray(data))],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    wanted = (("a", "decimal(12,2)"), ("B", "decimal(38,0)"), ("C", "string"), ("D", "string"), ("E", "int"), ("F", "bigint"), ("G", "date"))
    got = [tuple(r)[3:] for r in L.decode_records(dbf.headers(files), wanted).orderBy("_recno").collect()]
    D = decimal.Decimal
    assert got == [(D("12.30"), D("1234567890123456789012345"), "42.00", "2024-02-29", 17, 3, None),
                   (D("-0.10"), D(12), None, None, None, 13, None)]
