"""Live issue monitor over run reports as they arrive (Structured Streaming).

Each arriving report is parsed (unparseable bodies are skipped) and reduced, in
the same row, to one entry per (table, issue type) it mentions: how many such
issues it holds and the details of the last one.  A streaming aggregation keyed
by (table, issue type) then keeps entries, reports and the latest report by
saved_at (ties: greater report_id), so a report saved late still counts and can
never displace a later one.  State is one row per key; progress and state live
in the checkpoint, so a restarted query neither loses nor double counts reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import parse_reports
from ..session import run_folder
from ..sources.tables import stream_table

RESULT_COLUMNS = ["table_name", "issue_type", "entries", "reports", "last_report_id", "last_details"]


def per_report_entries(valid: DataFrame) -> DataFrame:
    """One row per (report, table, issue type): entries in the report and the
    details of its last such entry.  Stateless, so it works on streams."""
    issues = F.coalesce(F.col("doc.data_quality_issues"), F.array())
    pairs = F.array_distinct(F.transform(issues, lambda i: F.struct(i["table"].alias("t"), i["type"].alias("y"))))
    per = valid.select("report_id", "saved_at", issues.alias("issues"), F.explode(pairs).alias("p"))
    same = F.filter("issues", lambda i: i["table"].eqNullSafe(F.col("p.t")) & i["type"].eqNullSafe(F.col("p.y")))
    return per.select(
        "report_id", "saved_at", F.col("p.t").alias("table_name"), F.col("p.y").alias("issue_type"),
        F.size(same).alias("entries"), F.element_at(same, -1)["details"].alias("last_details"),
    )


def monitor(entries: DataFrame) -> DataFrame:
    """The (streaming or batch) aggregation over :func:`per_report_entries`."""
    latest = F.max_by(F.struct(F.col("report_id").alias("last_report_id"), "last_details"),
                      F.struct("saved_at", "report_id"))
    return entries.groupBy("table_name", "issue_type").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.count(F.lit(1)).cast("bigint").alias("reports"),
        latest.alias("w"),
    ).select("table_name", "issue_type", "entries", "reports", "w.last_report_id", "w.last_details")


def start(spark: SparkSession, reports_stream: DataFrame, out_path: str, checkpoint: str,
          available_now: bool = True):
    """Start the monitor: complete-mode aggregate, each batch written whole to
    ``out_path`` (a new version folder per epoch; the newest is current)."""
    valid, _ = parse_reports(reports_stream)
    agg = monitor(per_report_entries(valid))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch:012d}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The monitor's newest complete result."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("epoch="))
    return spark.read.parquet(f"{out_path}/{epochs[-1]}").select(*RESULT_COLUMNS)


def report_stream_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over every saved report available now and return its state."""
    folder = run_folder(spark, "report-monitor")
    q = start(spark, stream_table(spark, data_dir, "run_reports"), f"{folder}/state", f"{folder}/checkpoint")
    q.awaitTermination()
    return latest_result(spark, f"{folder}/state")
