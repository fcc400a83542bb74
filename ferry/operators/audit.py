"""Audit tables: issues, errors, load and normalization statistics, run reports.

The audit store is a folder of append-only parquet tables partitioned by
``run_id`` (so reading one run prunes to its partition), plus one JSON report
document per run in the legacy report layout.  Saved report documents (one JSON
body per row) are parsed back with a fixed schema; bodies that are not JSON
objects are quarantined.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISSUE_COLUMNS = "table string, type string, details string, rule_id bigint, n bigint"

TABLE_STATS = T.MapType(T.StringType(), T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
]))

REPORT_SCHEMA = T.StructType([
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("migration_stats", TABLE_STATS),
    T.StructField("normalization_stats", TABLE_STATS),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("context", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("time", T.StringType()),
    ]))),
    T.StructField("data_quality_issues", T.ArrayType(T.StructType([
        T.StructField("table", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("details", T.StringType()),
    ]))),
])


def now_text() -> str:
    return _dt.datetime.now().isoformat(timespec="microseconds")


class AuditStore:
    """Append-only audit tables below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def new_run_id(self) -> str:
        return _dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def _append(self, name: str, run_id: str, df: DataFrame) -> None:
        (df.withColumn("run_id", F.lit(run_id))
         .write.mode("append").partitionBy("run_id").parquet(f"{self.root}/{name}"))

    def _read(self, name: str, run_id: str, schema: str) -> DataFrame:
        spark = SparkSession.getActiveSession()
        try:
            df = spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)  # nothing was appended yet
        return df.filter(F.col("run_id") == run_id).drop("run_id")

    def append_issues(self, run_id: str, issues: DataFrame) -> None:
        """Issues: table, type, details and, when known, rule_id and the count n."""
        cols = {c: issues[c] for c in issues.columns}
        out = issues.select(
            cols["table"].cast("string").alias("table"), cols["type"].cast("string").alias("type"),
            cols["details"].cast("string").alias("details"),
            (cols["rule_id"] if "rule_id" in cols else F.lit(None)).cast("bigint").alias("rule_id"),
            (cols["n"] if "n" in cols else F.lit(None)).cast("bigint").alias("n"),
            F.lit(now_text()).alias("time"),
        )
        self._append("issues", run_id, out)

    def append_errors(self, run_id: str, errors: DataFrame) -> None:
        out = errors.select(
            F.col("context").cast("string"), F.col("error").cast("string"),
            F.lit(now_text()).alias("time"),
        )
        self._append("errors", run_id, out)

    def append_load_stats(self, run_id: str, stats: DataFrame) -> None:
        """Load statistics: table, rows (rows read), status."""
        out = stats.select(
            F.col("table").cast("string"), F.col("rows").cast("bigint"), F.col("status").cast("string"),
            F.lit(now_text()).alias("timestamp"),
        )
        self._append("load_stats", run_id, out)

    def append_normalization_stats(self, run_id: str, stats: DataFrame) -> None:
        """Row counts of the normalized tables: table, rows."""
        out = stats.select(F.col("table").cast("string"), F.col("rows").cast("bigint"),
                           F.lit("SUCCESS").alias("status"), F.lit(now_text()).alias("timestamp"))
        self._append("normalization_stats", run_id, out)

    def issues(self, run_id: str) -> DataFrame:
        return self._read("issues", run_id, ISSUE_COLUMNS + ", time string")

    def errors(self, run_id: str) -> DataFrame:
        return self._read("errors", run_id, "context string, error string, time string")

    def load_stats(self, run_id: str) -> DataFrame:
        return self._read("load_stats", run_id, "table string, rows bigint, status string, timestamp string")

    def normalization_stats(self, run_id: str) -> DataFrame:
        return self._read("normalization_stats", run_id, "table string, rows bigint, status string, timestamp string")

    def save_report(self, run_id: str, start_time: str) -> DataFrame:
        """Write the run's report document (legacy JSON layout) and return it.

        The document of one run holds per-table statistics and that run's issues
        and errors, so its size is bounded by tables and rules, not by rows.
        """
        spark = SparkSession.getActiveSession()

        def by_table(stats: DataFrame, name: str) -> DataFrame:
            entry = F.struct("table", F.struct("rows", "status", "timestamp"))
            return stats.agg(F.map_from_entries(F.collect_list(entry)).cast(TABLE_STATS).alias(name))

        stats = by_table(self.load_stats(run_id), "migration_stats").crossJoin(
            F.broadcast(by_table(self.normalization_stats(run_id), "normalization_stats")))
        errs = self.errors(run_id).agg(
            F.collect_list(F.struct("context", "error", "time")).alias("errors"))
        iss = self.issues(run_id).agg(
            F.collect_list(F.struct("table", "type", "details")).alias("data_quality_issues"))
        doc = (
            spark.range(1)
            .select(F.lit(start_time).alias("start_time"), F.lit(now_text()).alias("end_time"))
            .crossJoin(stats).crossJoin(F.broadcast(errs)).crossJoin(F.broadcast(iss))
            .select("start_time", "end_time", "migration_stats", "normalization_stats", "errors", "data_quality_issues")
        )
        doc.coalesce(1).write.mode("overwrite").json(f"{self.root}/reports/run_id={run_id}")
        return spark.read.schema(REPORT_SCHEMA).json(f"{self.root}/reports/run_id={run_id}")


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's parser ignores what follows the first value.  Inside brackets as well as inside
    an object, anything after the text's first value is a syntax error.
    """
    alone = [F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull() for before, after in (("[", "]"), ('{"a":', "}"))]
    return F.coalesce(text.rlike(r"^\s*\{") & alone[0] & alone[1], F.lit(False))


def parse_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse saved report bodies with the fixed report schema.

    Returns (valid, quarantined): valid rows carry report_id, report_path,
    saved_at and ``doc`` (the parsed struct); quarantined rows are bodies that are
    not a JSON object.
    """
    body = F.col("body")
    marked = reports.withColumn("_ok", is_json_object(body))
    valid = marked.filter("_ok").select(
        "report_id", "report_path", "saved_at",
        F.from_json(body, REPORT_SCHEMA).alias("doc"),
    )
    quarantined = marked.filter(~F.col("_ok")).drop("_ok")
    return valid, quarantined


def to_timestamp_text(c) -> "F.Column":
    """ISO date-time text (any fraction length, 'T' or space) as timestamp_ntz;
    NULL when absent or unreadable."""
    return c.try_cast("timestamp_ntz")


def _table_stats(valid: DataFrame, entry: str) -> DataFrame:
    return valid.select("report_id", F.explode(f"doc.{entry}").alias("table_name", "s")).select(
        "report_id", "table_name", F.col("s.rows").alias("rows"), F.col("s.status").alias("status"),
        to_timestamp_text(F.col("s.timestamp")).alias("logged_at"),
    )


def load_stats(valid: DataFrame) -> DataFrame:
    """One row per migration_stats entry of each valid report."""
    return _table_stats(valid, "migration_stats")


def normalization_stats(valid: DataFrame) -> DataFrame:
    """One row per normalized table that each valid report names."""
    return _table_stats(valid, "normalization_stats")


# Patterns that carry the count inside an issue's details text.
SCORE_PATTERN = r"^Score: (\d+)/100"
ROWS_PATTERN = r"\((\d+) rows\)$"
DUPLICATES_PATTERN = r"Found (\d+) duplicate IDs"


def issue_count(details) -> "F.Column":
    """The number in an issue's details text, or NULL."""
    def grab(p):
        return F.when(details.rlike(p), F.regexp_extract(details, p, 1).try_cast("bigint"))
    return F.coalesce(grab(SCORE_PATTERN), grab(ROWS_PATTERN), grab(DUPLICATES_PATTERN))


def audit_log(valid: DataFrame) -> DataFrame:
    """One row per data-quality issue of each valid report, with its count."""
    return valid.select("report_id", F.posexplode("doc.data_quality_issues").alias("seq", "i")).select(
        "report_id", F.col("seq").cast("int"), F.col("i.table").alias("table_name"),
        F.col("i.type").alias("issue_type"), F.col("i.details").alias("details"),
        issue_count(F.col("i.details")).alias("n"),
    )


def error_log(valid: DataFrame) -> DataFrame:
    """One row per recorded error of each valid report."""
    return valid.select("report_id", F.posexplode("doc.errors").alias("seq", "e")).select(
        "report_id", F.col("seq").cast("int"), F.col("e.context").alias("context"),
        F.col("e.error").alias("error"), to_timestamp_text(F.col("e.time")).alias("error_time"),
    )


def run_summary(valid: DataFrame) -> DataFrame:
    """One row per valid report: times, tables, rows read, errors, issues, status."""
    d = F.col("doc")
    errors = F.coalesce(F.size(d["errors"]), F.lit(0))
    errors = F.when(d["errors"].isNull(), F.lit(0)).otherwise(F.size(d["errors"]))
    issues = F.when(d["data_quality_issues"].isNull(), F.lit(0)).otherwise(F.size(d["data_quality_issues"]))
    stats = F.coalesce(F.map_values(d["migration_stats"]), F.array())
    return valid.select(
        "report_id",
        to_timestamp_text(d["start_time"]).alias("started_at"),
        to_timestamp_text(d["end_time"]).alias("ended_at"),
        F.when(d["migration_stats"].isNull(), F.lit(0)).otherwise(F.size(d["migration_stats"])).cast("int").alias("tables"),
        F.aggregate(stats, F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(s["rows"], F.lit(0).cast("bigint"))).alias("rows_read"),
        errors.cast("int").alias("errors"),
        issues.cast("int").alias("issues"),
        F.when(errors == 0, F.lit("SUCCESS")).otherwise(F.lit("COMPLETED WITH ERRORS")).alias("status"),
    )


def scoreboard(valid: DataFrame) -> DataFrame:
    """Every NDS_SCORE issue whose details start with 'Score: <digits>', labelled."""
    log = audit_log(valid).filter(F.col("issue_type") == "NDS_SCORE")
    score = F.regexp_extract("details", r"^Score: (\d+)", 1)
    scored = log.filter(F.col("details").rlike(r"^Score: \d")).withColumn("score", score.try_cast("int"))
    high = F.col("score") > 50
    return scored.select(
        "report_id", "seq", "table_name", "score",
        F.when(high, F.lit("Needs Normalization")).otherwise(F.lit("Good Structure")).alias("verdict"),
        F.when(high, F.lit("High")).otherwise(F.lit("Low")).alias("level"),
    )
