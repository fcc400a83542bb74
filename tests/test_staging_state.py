"""Loads that continue from earlier staging: made-up exports that arrive one after the other."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from ferry.sources.tables import stream_table
from ferry.streaming import landing_stream
from tests.compare import spark_rows
from tests.dbf_model import make_dbf

FILE = "path string, modification_time timestamp_ntz, length bigint, content binary"


def file(path, day, fields, rows):
    data = make_dbf(fields, rows)
    return path, dt.datetime(2026, 1, day), len(data), bytearray(data)


CUSTOMERS = [("CUST_ID", "N", 5, 0), ("NAME", "C", 5, 0)]
MOVES = [("PROD_ID", "N", 5, 0), ("QTY", "N", 3, 0)]
FIRST = [file("/a/customers.dbf", 1, CUSTOMERS, [["1", "Ann"], ["2", "Bob"]]), file("/a/stockmov.dbf", 1, MOVES, [["7", "3"], ["7", "3"]]),
         file("/a/parts_orders.dbf", 1, [("ORDER_ID", "N", 4, 0)], [["1"]])]
SECOND = [file("/b/customers.dbf", 2, CUSTOMERS, [["2", "Rob"], ["", "none"]]), file("/b/stockmov.dbf", 2, MOVES, [["8", "1"]]),
          file("/b/parts_orders.dbf", 2, [("ORDER_ID", "N", 4, 0), ("NOTE", "C", 4, 0)], [["2", "new"]])]


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    """A data folder whose landing area grows; its staging tables are empty."""
    for table in ("stg_customers", "stg_orders", "stg_employees", "stg_products"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")

    def land(files):
        spark.createDataFrame(files, FILE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing_files.parquet")
        return str(tmp_path)

    return land


def test_the_stream_survives_a_new_field(spark, folder, tmp_path):
    def run(at):
        return sorted(spark_rows(landing_stream.run_stream(spark, stream_table(spark, at, "landing_files"), str(tmp_path / "stream"), {})))

    run(folder(FIRST))
    assert run(folder(SECOND)) == [("customers", 2, 4, 1, 2), ("parts_orders", 2, 2, 0, 2), ("stockmov", 2, 3, 0, 3)]
