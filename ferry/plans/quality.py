"""Quality jobs over the staging tables: rules, duplicate keys, orphans, constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.audit import AuditStore
from ..operators.incremental import run_new_days
from ..operators.quality_runs import QualityRuns
from ..session import run_folder
from ..sources.tables import all_exports, read_table
from .staging import KEYS, STAGING, staging_state, staging_tables


def _rules(spark: SparkSession, data_dir: str):
    rules_df = read_table(spark, data_dir, "quality_rules")
    return rules_df, Q.load_rules(rules_df)


def _counts_of(spark: SparkSession, data_dir: str, rule_type: str) -> DataFrame:
    tables = staging_tables(spark, data_dir)
    _, rules = _rules(spark, data_dir)
    mine = [r for r in rules if (r.rule_type or "").lower() == rule_type]
    return Q.rule_counts(spark, mine, tables, Q.validate(spark, rules, tables)).select(
        "rule_id", "table_name", "column_name", "n_rows", "details"
    )


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a required value (NULL, or '' for text) per valid rule."""
    return _counts_of(spark, data_dir, "required")


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside a rule's bounds per valid range rule."""
    return _counts_of(spark, data_dir, "range")


def rule_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL rows not matching a rule's pattern (case ignored) per valid rule."""
    return _counts_of(spark, data_dir, "regex")


def rule_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL rows outside a rule's allowed values (case ignored) per valid rule."""
    return _counts_of(spark, data_dir, "enum")


def invalid_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that cannot run, with their first failing reason; also logged as errors."""
    tables = staging_tables(spark, data_dir)
    rules_df, rules = _rules(spark, data_dir)
    bad = Q.invalid_rule_rows(spark, rules_df, rules, tables)
    store = AuditStore(run_folder(spark, "rule-check"))
    run_id = store.new_run_id()
    store.append_errors(run_id, Q.invalid_rule_errors(bad))
    return bad


def issues(spark: SparkSession, tables: dict[str, DataFrame], rules_df: DataFrame,
           rules: list[Q.Rule]) -> tuple[DataFrame, DataFrame]:
    """Issue rows of one diagnostics run and the invalid rules.

    Duplicate keys come first, then every valid rule with a positive count.
    Columns: table_name, issue_type, rule_id, n_rows, details.
    """
    invalid = Q.validate(spark, rules, tables)
    dups = Q.duplicate_keys(tables, {k: KEYS[k] for k in tables}).filter(F.col("duplicate_ids") > 0)
    dup_issues = dups.select(
        "table_name", F.lit("DUPLICATE_PK").alias("issue_type"),
        F.lit(None).cast("bigint").alias("rule_id"),
        F.col("duplicate_ids").alias("n_rows"), "details",
    )
    counts = Q.rule_counts(spark, rules, tables, invalid).filter(F.col("n_rows") > 0)
    issue_type = F.create_map(*[x for kv in Q.ISSUE_TYPES.items() for x in map(F.lit, kv)])
    rule_issues = counts.select(
        "table_name", issue_type[F.col("rule_type")].alias("issue_type"), "rule_id", "n_rows", "details"
    )
    bad = Q.invalid_rule_rows(spark, rules_df, rules, tables)
    return dup_issues.unionByName(rule_issues), bad


def rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All diagnostics of one run; issues appended to the audit log, invalid rules
    logged as errors."""
    tables = staging_tables(spark, data_dir)
    rules_df, rules = _rules(spark, data_dir)
    found, bad = issues(spark, tables, rules_df, rules)
    store = AuditStore(run_folder(spark, "diagnostics"))
    run_id = store.new_run_id()
    store.append_errors(run_id, Q.invalid_rule_errors(bad))
    store.append_issues(run_id, found.select(
        F.col("table_name").alias("table"), F.col("issue_type").alias("type"), "details",
        "rule_id", F.col("n_rows").alias("n")))
    return store.issues(run_id).select(
        F.col("table").alias("table_name"), F.col("type").alias("issue_type"), "rule_id",
        F.col("n").alias("n_rows"), "details",
    )


def daily_quality(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load all exports day by day and show every check's count before and after each load.
    A later call with the same ``state_dir`` continues with new files."""
    rules_df, rules = _rules(spark, data_dir)
    state = staging_state(spark, data_dir, state_dir, "daily-quality")
    bad = Q.invalid_rule_rows(spark, rules_df, rules, staging_tables(spark, data_dir))
    state.audit.append_errors(state.audit.new_run_id(), Q.invalid_rule_errors(bad))
    checks = QualityRuns(rules, STAGING)
    run_new_days(state, all_exports(spark, data_dir), follow_ups=[checks])
    return checks.log(state)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: repeated key values and surplus rows."""
    return Q.duplicate_keys(staging_tables(spark, data_dir), KEYS)


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated staging key with its row and version counts."""
    return Q.duplicate_key_groups(staging_tables(spark, data_dir), KEYS)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: rows repeating another row in every column."""
    return Q.exact_duplicate_rows(staging_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging orders naming a customer id that no staging customer has."""
    t = staging_tables(spark, data_dir)
    return Q.orphan_rows(t["orders"], t["customers"], "CUST_ID", "CUST_ID").select(
        "ORDER_ID", "CUST_ID", "ORDER_DT", "AMOUNT"
    )


# References between staging tables: (child, column, parent, column).
REFERENCES = (
    ("orders", "CUST_ID", "customers", "CUST_ID"),
    ("orders", "REP_ID", "employees", "EMP_ID"),
    ("employees", "MGR_ID", "employees", "EMP_ID"),
)


def orphan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity of every reference between staging tables."""
    t = staging_tables(spark, data_dir)
    parts = []
    for child, fk, parent, pk in REFERENCES:
        s = Q.reference_summary(t[child], t[parent], fk, pk)
        parts.append(s.select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pk).alias("parent_column"), "*",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Constraints of the application users table, from its versioned DDL.
USERS_CONSTRAINTS = [
    Q.Constraint("id", "NOT NULL"),
    Q.Constraint("id", "UNIQUE"),
    Q.Constraint("username", "NOT NULL"),
    Q.Constraint("username", "UNIQUE"),
    Q.Constraint("username", "MAX LENGTH", max_length=50),
    Q.Constraint("email", "UNIQUE"),
    Q.Constraint("email", "MAX LENGTH", max_length=255),
    Q.Constraint("age", "CHECK", check="age >= 0"),
]


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the users table's declared constraints."""
    return Q.constraint_violations(read_table(spark, data_dir, "app_users"), USERS_CONSTRAINTS)


def quarantine_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging customers breaking at least one valid rule, tagged with those rules.

    The clean rows and the quarantined rows are both written; the quarantined
    table is returned."""
    tables = staging_tables(spark, data_dir)
    _, rules = _rules(spark, data_dir)
    folder = run_folder(spark, "quarantine")
    clean, quarantined = Q.quarantine(spark, tables["customers"], "customers", rules, tables)
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    quarantined.write.mode("overwrite").parquet(f"{folder}/quarantined")
    return spark.read.parquet(f"{folder}/quarantined")
