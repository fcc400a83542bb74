"""Keyed merge and keyless append laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferry.operators import landing as L
from ferry.operators import load as LD
from ferry.sources import dbf
from tests.compare import same_rows, spark_rows
from tests.dbf_model import make_dbf

TARGET = "K bigint, V string"
SOURCE = "K bigint, V string, _modified timestamp_ntz, _path string, _recno bigint"
T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)


def test_upsert_last_row_wins_and_target_only_stays(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullkey"), (1, "dup")], TARGET)
    source = spark.createDataFrame([
        (1, "first", T0, "/a", 0), (1, "later", T1, "/a", 0), (3, None, T0, "/b", 5),
        (None, "rejected", T1, "/b", 6), (3, "earlier-recno", T0, "/b", 4),
    ], SOURCE)
    got = spark_rows(LD.upsert(target, source, "K"))
    ok, why = same_rows(got, [(2, "keep"), (None, "nullkey"), (1, "later"), (3, None)])
    assert ok, why


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], TARGET)
    source = spark.createDataFrame([(2, "c", T0, "/a", 0), (4, "d", T0, "/a", 1)], SOURCE)
    once = LD.upsert(target, source, "K")
    twice = LD.upsert(once, source, "K")
    ok, why = same_rows(spark_rows(once), spark_rows(twice))
    assert ok, why


def test_replacing_keys_equals_a_merge(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullkey"), (1, "dup")], TARGET)
    source = spark.createDataFrame([(1, "new", T0, "/a", 0), (3, "first", T0, "/a", 1), (3, "last", T1, "/a", 0), (None, "x", T1, "/a", 2)], SOURCE)
    replaced = LD.replace_keys(target, LD.latest_per_key(source, "K", target.columns), "K")
    ok, why = same_rows(spark_rows(replaced), spark_rows(LD.upsert(target, source, "K")))
    assert ok, why


def test_first_records_in_source_order(spark):
    # Made-up exports; the older file's first record is deleted.
    blobs = [("/b.dbf", T0, make_dbf([("K", "N", 3, 0)], [["1"], ["2"], ["3"]], deleted={0})),
             ("/a.dbf", T1, make_dbf([("K", "N", 3, 0)], [["4"], ["5"]]))]
    files = spark.createDataFrame([(p, t, len(b), bytearray(b)) for p, t, b in blobs],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    first = L.first_records(dbf.headers(files), (("K", "bigint"),), 3)
    assert sorted(r["K"] for r in first.collect()) == [2, 3, 4]


def test_append_files_is_idempotent(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x", T0, "/a", 0), (1, "x", T0, "/a", 1), (2, None, T0, "/b", 0)], SOURCE)
    path = str(tmp_path / "keyless")
    LD.append_files(rows, path, ["K", "V"])
    LD.append_files(rows.filter(F.col("_path") == "/a"), path, ["K", "V"])
    got = spark_rows(spark.read.parquet(path).select("K", "V"))
    ok, why = same_rows(got, [(1, "x"), (1, "x"), (2, None)])
    assert ok, why


def test_change_stats(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (5, "z"), (None, "n")], TARGET)
    source = spark.createDataFrame([(1, "a", T0, "/a", 0), (2, "b", T0, "/a", 1), (3, "c", T0, "/a", 2),
                                    (None, "q", T0, "/a", 3)], SOURCE)
    r = LD.change_stats(source, target, "K").first()
    assert (r["rows_read"], r["source_keys"], r["inserted"], r["updated"], r["unchanged"], r["target_only"]) == \
        (3, 3, 1, 1, 1, 1)


def test_rejected_records_skip_failed_tables(spark):
    # Made-up export files: one record without a key, one table with a file lacking the key field,
    # one with an unreadable file.
    key, name = ("CUST_ID", "N", 5, 0), ("NAME", "C", 4, 0)
    blobs = {
        "/a/customers.dbf": make_dbf([name, key], [["Ann", "1"], ["Bob", ""], ["", ""]], deleted={2}),
        "/a/products.dbf": make_dbf([("PROD_ID", "N", 5, 0)], [[""]]), "/b/products.dbf": make_dbf([name], [["x"]]),
        "/a/orders.dbf": make_dbf([("ORDER_ID", "N", 5, 0)], [[""]]), "/b/orders.dbf": b"short",
        "/a/stockmov.dbf": make_dbf([name], [[""]]),
    }
    files = spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in blobs.items()],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    rejected, failed = LD.rejected_records(files)
    (row,) = rejected.collect()
    assert (row["path"], row["recno"], row["key_column"], row["texts"]) == ("/a/customers.dbf", 1, "CUST_ID", ["Bob", None])
    assert bytes(row["record"]) == b" Bob      "
    assert dict(spark_rows(failed)) == {"products": "key column PROD_ID missing", "orders": "unreadable file"}


def test_deleted_records_look_in_their_own_table(spark):
    # Made-up exports: key 1 lives on in another table only, key 2 in the same table.
    field = [("EMP_ID", "N", 3, 0)]
    blobs = {"/a/employees.dbf": make_dbf(field, [["1"], ["2"], ["2"], [""]], deleted={0, 1, 3}),
             "/a/employees_old.dbf": make_dbf(field, [["1"], ["9"]], deleted={1})}
    files = spark.createDataFrame([(p, T0, len(b), bytearray(b)) for p, b in blobs.items()],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    staged = spark.createDataFrame([("EMP_ID", 1), ("CUST_ID", 2), ("EMP_ID", 9), ("EMP_ID", None)], "key_column string, key_value bigint")
    ok, why = same_rows(spark_rows(LD.deleted_records(files, staged)), [
        ("employees", "/a/employees.dbf", 0, 1, True, False), ("employees", "/a/employees.dbf", 1, 2, False, True),
        ("employees", "/a/employees.dbf", 3, None, False, False), ("employees_old", "/a/employees_old.dbf", 1, 9, True, False)])
    assert ok, why


def test_applied_files_are_listed_without_their_contents(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    paths = L.table_paths(files, L.STOCKMOV)
    assert "content" not in paths._jdf.queryExecution().executedPlan().toString()
    assert sorted(paths.collect()) == sorted(L.table_headers(files, L.STOCKMOV).select("path").collect()) != []
