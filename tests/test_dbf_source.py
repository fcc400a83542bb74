"""The dBASE data source: the same rows as the scan of a listing, read in ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferry.operators import landing as L
from ferry.sources import dbf
from ferry.sources.dbf_source import DbfReader, headers_of_folder, scan_folder
from tests import dbf_model as M


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The files of the landing listing, written out."""
    root = tmp_path_factory.mktemp("landing")
    for row in spark.read.parquet(f"{small_dir}/landing_files.parquet").collect():
        path = root / row["path"].lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(root)


def rows(df, root=""):
    return sorted((r["path"].removeprefix(root), *r[1:-1], bytes(r[-1])) for r in df.collect())


@pytest.mark.parametrize("range_bytes", [1, 2000, 1 << 25])
def test_ranges_give_the_scan_of_the_listing(spark, small_dir, folder, range_bytes):
    want = rows(dbf.scan(spark.read.parquet(f"{small_dir}/landing_files.parquet")))
    if range_bytes == 1:  # one task for each record is slow, so one small table will do
        at = next(p for p, *_ in want if "products" in p.lower())
        assert rows(scan_folder(spark, folder + at, range_bytes), folder) == [r for r in want if r[0] == at]
    else:
        assert rows(scan_folder(spark, f"file://{folder}", range_bytes), folder) == want


def test_a_large_file_is_read_by_many_tasks(tmp_path):
    (tmp_path / "Big.DBF").write_bytes(M.make_dbf([("A", "C", 99, 0)], [["x"]] * 1000))
    ranges = DbfReader(str(tmp_path), "records", 10_000).partitions()
    assert [(p.first, p.count) for p in ranges] == [(i, 100) for i in range(0, 1000, 100)]


def test_headers_and_typed_rows(spark, small_dir, folder):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    wanted = ["header_len", "record_len", "declared_count", "full_records", "fields"]
    got = headers_of_folder(spark, folder).select(F.substring("path", len(folder) + 1, 999).alias("path"), *wanted)
    assert sorted(map(str, got.collect())) == sorted(map(str, dbf.headers(files).select("path", *wanted).collect()))
    typed = L.folder_table(spark, folder, L.CUSTOMERS).drop("_modified", "_path")
    assert sorted(map(str, typed.collect())) == sorted(map(str, L.landing_table(files, L.CUSTOMERS).drop("_modified", "_path").collect()))


def test_a_folder_without_tables(spark, tmp_path):
    (tmp_path / "short.dbf").write_bytes(b"\x03")
    (tmp_path / "notes.txt").write_bytes(b"x" * 99)
    assert scan_folder(spark, str(tmp_path)).count() == 0
    assert headers_of_folder(spark, str(tmp_path)).count() == 0
