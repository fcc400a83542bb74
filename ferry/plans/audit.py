"""Jobs over saved run reports: load statistics, issues, errors, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import audit as A
from ..session import run_folder
from ..sources.tables import read_table


def _valid(spark: SparkSession, data_dir: str, quarantine: bool = False, table: str = "run_reports") -> DataFrame:
    valid, bad = A.parse_reports(read_table(spark, data_dir, table))
    if quarantine:
        bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'report-quarantine')}/bodies")
    return valid


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table load statistics of every valid saved report; bad bodies quarantined."""
    return A.load_stats(_valid(spark, data_dir, quarantine=True))


def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the normalized tables in every run that rebuilt them; bad bodies quarantined."""
    return A.normalization_stats(_valid(spark, data_dir, quarantine=True, table="refresh_reports"))


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-quality issue of every valid report with its count, appended to
    an issue table keyed by report."""
    log = A.audit_log(_valid(spark, data_dir, quarantine=True))
    folder = run_folder(spark, "audit-log")
    log.write.mode("append").parquet(f"{folder}/issues")
    return spark.read.parquet(f"{folder}/issues").select(
        "report_id", "seq", "table_name", "issue_type", "details", "n")


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded error of every valid report."""
    return A.error_log(_valid(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid report: times, tables, rows read, errors, issues and status."""
    return A.run_summary(_valid(spark, data_dir))


def nds_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalization score in the reports, labelled by need."""
    return A.scoreboard(_valid(spark, data_dir))


def latest_load_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's most recent load entry over all reports and its load count."""
    stats = A.load_stats(_valid(spark, data_dir))
    order = F.struct(F.col("logged_at").isNotNull(), F.col("logged_at"), F.col("report_id"))
    return stats.groupBy("table_name").agg(
        F.max_by(F.struct("report_id", "rows", "status", "logged_at"), order).alias("w"),
        F.count(F.lit(1)).alias("loads"),
    ).select("table_name", "w.report_id", "w.rows", "w.status", "w.logged_at", F.col("loads").cast("bigint"))


def issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue entries per day, table and type, with distinct reports and summed counts."""
    valid = _valid(spark, data_dir)
    started = A.run_summary(valid).select("report_id", "started_at").filter(F.col("started_at").isNotNull())
    log = A.audit_log(valid).join(started, "report_id")
    return log.groupBy(F.to_date("started_at").alias("day"), "table_name", "issue_type").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("report_id").alias("reports"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_n"),
    )


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the most recent run: rows per table, latest score and verdict,
    error and issue totals."""
    valid = _valid(spark, data_dir)
    latest = valid.agg(F.max_by("report_id", F.struct("saved_at", "report_id")).alias("report_id"))
    run = valid.join(latest, "report_id")
    stats = A.load_stats(run).select("report_id", "table_name", "rows")
    scores = A.scoreboard(run).groupBy("report_id", "table_name").agg(
        F.max_by(F.struct("score", "verdict"), "seq").alias("s"))
    summary = A.run_summary(run).select("report_id", "errors", "issues")
    return (stats.join(scores, ["report_id", "table_name"], "left").join(summary, "report_id")
            .select("report_id", "table_name", "rows", F.col("s.score").alias("nds_score"),
                    F.col("s.verdict").alias("verdict"), "errors", "issues"))
