"""Multi-stage runs: score and load, the full migration run, the quality scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as P
from ..operators import quality as Q
from ..operators.audit import AuditStore, now_text
from ..session import run_folder
from ..sources.store import TableStore
from ..sources.tables import landing_files, read_table
from . import load as LP
from . import normalize as NP
from . import quality as QP
from .profile import head_sample_scores
from .staging import KEYS, STAGING, staging_tables


def _targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table, _ in STAGING.values()}


def _score_issues(scores: DataFrame) -> DataFrame:
    return scores.select(F.col("table_name").alias("table"), F.lit("NDS_SCORE").alias("type"),
                         "details", F.col("nds_score").cast("bigint").alias("n"))


def score_and_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landing table on its first 500 live rows, then load every table;
    scores are logged as issues and the run's report is saved."""
    files = landing_files(spark, data_dir)
    root = run_folder(spark, "score-sync")
    audit = AuditStore(f"{root}/audit")
    run_id, started = audit.new_run_id(), now_text()
    scores = head_sample_scores(spark, files)
    scores.write.mode("overwrite").parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    audit.append_issues(run_id, _score_issues(scores))
    results = LP.sync(spark, files, _targets(spark, data_dir), TableStore(spark, f"{root}/staging"), audit, run_id)
    audit.save_report(run_id, started)
    synced = LP.results_frame(spark, results)
    return synced.join(scores, "table_name", "left").select(
        "table_name", "nds_score", "details", "rows_read", "status")


def migration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch entry point: score landing tables, load staging, run diagnostics
    on the loaded tables, rebuild the normalized schema and save the run record.

    Quality findings never stop later stages; a fatal failure is recorded as
    MAIN_CRASH in the run's report before it is raised."""
    files = landing_files(spark, data_dir)
    root = run_folder(spark, "migration")
    audit = AuditStore(f"{root}/audit")
    run_id, started = audit.new_run_id(), now_text()
    try:
        scores = head_sample_scores(spark, files)
        scores.write.mode("overwrite").parquet(f"{root}/scores")
        scores = spark.read.parquet(f"{root}/scores")
        audit.append_issues(run_id, _score_issues(scores))
        store = TableStore(spark, f"{root}/staging")
        results = LP.sync(spark, files, _targets(spark, data_dir), store, audit, run_id)
        loaded = {short: (store.read(table) if store.exists(table) else read_table(spark, data_dir, table))
                  for short, (table, _) in STAGING.items()}
        rules_df = read_table(spark, data_dir, "quality_rules")
        rules = Q.load_rules(rules_df)
        found, bad = QP.issues(spark, loaded, rules_df, rules)
        audit.append_errors(run_id, Q.invalid_rule_errors(bad))
        audit.append_issues(run_id, found.select(
            F.col("table_name").alias("table"), F.col("issue_type").alias("type"), "details", "rule_id",
            F.col("n_rows").alias("n")))
        NP.rebuild(spark, loaded, f"{root}/normalized", audit, run_id)
        audit.save_report(run_id, started)
    except Exception as exc:
        audit.append_errors(run_id, spark.createDataFrame([("MAIN_CRASH", str(exc))],
                                                          "context string, error string"))
        audit.save_report(run_id, started)
        raise
    per_table = audit.issues(run_id).filter(F.col("type") != "NDS_SCORE").groupBy(
        F.col("table").alias("table_name")).agg(F.count(F.lit(1)).alias("issues"))
    synced = LP.results_frame(spark, results)
    return (synced.join(scores.select("table_name", "nds_score"), "table_name", "left")
            .join(per_table, "table_name", "left")
            .select("table_name", "nds_score", "rows_read", "status",
                    F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues")))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per staging table: rows, duplicate ids, rule issues and the
    rows they cover, invalid rules and the normalization score."""
    tables = staging_tables(spark, data_dir)
    rules_df = read_table(spark, data_dir, "quality_rules")
    rules = Q.load_rules(rules_df)
    invalid = Q.validate(spark, rules, tables)
    counts = Q.rule_counts(spark, rules, tables, invalid).filter(F.col("n_rows") > 0).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rule_issues"), F.sum("n_rows").alias("violations"))
    bad = {}
    for r in rules:
        if r.rule_id in invalid:
            bad[(r.table_name or "").lower()] = bad.get((r.table_name or "").lower(), 0) + 1
    bad_df = spark.createDataFrame([(k, v) for k, v in bad.items()] or [("", 0)], "table_name string, invalid_rules bigint")
    dups = Q.duplicate_keys(tables, KEYS).select("table_name", "duplicate_ids")
    rows = P.stats_for(tables)
    scores = P.nds_scores(rows).select("table_name", "nds_score")
    sizes = rows.groupBy("table_name").agg(F.first("rows").alias("rows"))
    return (sizes.join(dups, "table_name").join(counts, "table_name", "left")
            .join(bad_df, "table_name", "left").join(scores, "table_name")
            .select("table_name", F.col("rows").cast("bigint"), "duplicate_ids",
                    F.coalesce("rule_issues", F.lit(0)).cast("bigint").alias("rule_issues"),
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    F.coalesce("invalid_rules", F.lit(0)).cast("bigint").alias("invalid_rules"),
                    "nds_score"))
