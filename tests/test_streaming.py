"""Streaming jobs end where the batch jobs end, whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import os
from ferry.sources.tables import stream_table
from ferry.streaming import landing_stream, report_stream
from ferry.operators import audit as A
from tests.compare import same_rows, spark_rows
from tests.dbf_model import make_dbf


def test_report_monitor_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = spark_rows(report_stream.report_stream_issues(spark, data_dir))
    valid, _ = A.parse_reports(spark.read.parquet(f"{data_dir}/run_reports.parquet"))
    expected = spark_rows(report_stream.monitor(report_stream.per_report_entries(valid)))
    ok, why = same_rows(got, expected)
    assert ok, why


def test_monitor_reads_a_table_saved_as_a_folder(spark, data_root, tmp_path):
    reports = spark.read.parquet(f"{data_root}/sf0.001/run_reports.parquet")
    reports.repartition(3).write.parquet(str(tmp_path / "run_reports.parquet"))
    got = spark_rows(report_stream.report_stream_issues(spark, str(tmp_path)))
    ok, why = same_rows(got, spark_rows(report_stream.report_stream_issues(spark, f"{data_root}/sf0.001")))
    assert ok and got, why


def test_landing_stream_continues_without_applying_files_twice(spark, tmp_path):
    # Made-up exports; the second file lands after the first run has stopped.
    def land(name, day, rows):
        data = make_dbf([("CUST_ID", "N", 5, 0), ("NAME", "C", 5, 0)], rows)
        spark.createDataFrame([(f"/{name}/customers.dbf", dt.datetime(2026, 1, day), len(data), bytearray(data))],
                              "path string, modification_time timestamp_ntz, length bigint, content binary").coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "landing_files.parquet"))

    def run():
        stream = stream_table(spark, str(tmp_path), "landing_files")
        return spark_rows(landing_stream.run_stream(spark, stream, str(tmp_path / "state"), {}))

    land("a", 1, [["1", "Ann"], ["2", "Bob"]])
    assert run() == [("customers", 1, 2, 0, 2)]
    land("b", 2, [["2", "Rob"], ["3", "Cy"], ["", "none"]])
    assert run() == run() == [("customers", 2, 5, 1, 3)]
    # Each batch was cut into records once, and the merge read one row for each key.
    cut = list((tmp_path / "state" / "batches").iterdir())
    assert sorted(spark.read.parquet(f"{b}/latest/stg_customers").count() for b in cut) == [2, 2]


def test_small_files_share_a_micro_batch(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    sizes = []
    stream_table(spark, str(tmp_path), "numbers").writeStream.foreachBatch(lambda batch, epoch: sizes.append(batch.count())).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [30]
