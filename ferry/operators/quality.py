"""Data-quality checks over staging tables: rules, duplicate keys, orphans, constraints.

Checks only count; they never change data.  A rule set is a small declarative
table (one row per rule); it is read to the driver to build the plan, because each
rule becomes one boolean ``Column``.  All rules of a table are then counted in a
single aggregation, so each staging table is scanned once however many rules it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_TYPES = ("required", "range", "regex", "enum")
ISSUE_TYPES = {
    "required": "MISSING_VALUE",
    "range": "OUT_OF_RANGE",
    "regex": "INVALID_FORMAT",
    "enum": "INVALID_CHOICE",
}
DEFAULT_MSG = "Validation Failed"
@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    rule_type: str
    msg: str | None
    min_value: float | None
    max_value: float | None
    pattern: str | None
    allowed_values: tuple[str, ...] | None

    @property
    def message(self) -> str:
        return self.msg if self.msg is not None else DEFAULT_MSG


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table (bounded configuration) into rule objects, by rule_id."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        vals = r["allowed_values"]
        out.append(
            Rule(
                int(r["rule_id"]), r["table_name"], r["column_name"], r["rule_type"], r["msg"],
                r["min_value"], r["max_value"], r["pattern"],
                tuple(vals) if vals is not None else None,
            )
        )
    return out


def _pattern_is_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether the JVM's regular-expression engine accepts ``pattern``."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def end_anchored(pattern: str) -> str:
    """Make every unescaped ``$`` outside a character class match only at the very
    end of the value (Java's ``$`` also matches before a final line break)."""
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
        elif ch == "[":
            in_class = True
            if pattern[i + 1:i + 2] == "]":
                out.append("[]")
                i += 2
                continue
        elif ch == "$":
            out.append("\\z")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` in any letter case."""
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f.name
    return None


def validate(spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame]) -> dict[int, str]:
    """First failing reason per invalid rule (valid rules are absent).

    Reasons, checked in order: unknown type, unknown table, unknown column,
    no bounds, missing pattern, bad pattern, empty list.
    """
    by_name = {k.lower(): v for k, v in tables.items()}
    reasons: dict[int, str] = {}
    for r in rules:
        rtype = (r.rule_type or "").lower()
        df = by_name.get((r.table_name or "").lower())
        if rtype not in RULE_TYPES:
            reasons[r.rule_id] = "unknown type"
        elif df is None:
            reasons[r.rule_id] = "unknown table"
        elif resolve_column(df, r.column_name or "") is None:
            reasons[r.rule_id] = "unknown column"
        elif rtype == "range" and r.min_value is None and r.max_value is None:
            reasons[r.rule_id] = "no bounds"
        elif rtype == "regex" and r.pattern is None:
            reasons[r.rule_id] = "missing pattern"
        elif rtype == "regex" and not _pattern_is_valid(spark, r.pattern):
            reasons[r.rule_id] = "bad pattern"
        elif rtype == "enum" and not r.allowed_values:
            reasons[r.rule_id] = "empty list"
    return reasons


def _bound(value: float, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.lit(Decimal(repr(value)))
    return F.lit(value)


def violation(rule: Rule, df: DataFrame) -> Column:
    """Boolean Column: true on rows that break ``rule`` (NULL never breaks a check
    other than 'required')."""
    name = resolve_column(df, rule.column_name)
    dtype = df.schema[name].dataType
    c = F.col(name)
    rtype = rule.rule_type.lower()
    if rtype == "required":
        if isinstance(dtype, T.StringType):
            return c.isNull() | (c == F.lit(""))
        return c.isNull()
    if rtype == "range":
        # Text counts where it reads as a number; dates and flags have no numeric range.
        if isinstance(dtype, T.StringType):
            c, dtype = c.try_cast("double"), T.DoubleType()
        elif not isinstance(dtype, T.NumericType):
            return F.lit(False)
        cond = F.lit(False)
        if rule.min_value is not None:
            cond = cond | (c < _bound(rule.min_value, dtype))
        if rule.max_value is not None:
            cond = cond | (c > _bound(rule.max_value, dtype))
        return F.coalesce(cond, F.lit(False))
    if rtype == "regex":
        text = c.cast("string")
        matched = F.regexp_like(text, F.lit("(?i)" + end_anchored(rule.pattern)))
        return text.isNotNull() & ~matched
    if rtype == "enum":
        allowed = [v.lower() for v in rule.allowed_values if v is not None]
        text = c.cast("string")
        return text.isNotNull() & ~F.lower(text).isin(allowed)
    raise ValueError(f"unknown rule type {rule.rule_type!r}")


_COUNT_SCHEMA = (
    "rule_id bigint, table_name string, column_name string, rule_type string, "
    "n_rows bigint, details string"
)


def rule_counts(spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame],
                invalid: dict[int, str] | None = None) -> DataFrame:
    """Violation count of every valid rule: one aggregation per table for all its rules.

    Columns: rule_id, table_name (lower-cased), column_name (lower-cased), rule_type,
    n_rows, details ('<msg> (<n> rows)').
    """
    invalid = validate(spark, rules, tables) if invalid is None else invalid
    by_name = {k.lower(): v for k, v in tables.items()}
    parts = []
    for tname in sorted({r.table_name.lower() for r in rules if r.rule_id not in invalid}):
        df = by_name[tname]
        mine = [r for r in rules if r.rule_id not in invalid and r.table_name.lower() == tname]
        counts = df.agg(*[F.count_if(violation(r, df)).alias(f"n{i}") for i, r in enumerate(mine)])
        entries = [
            F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(tname).alias("table_name"),
                F.lit(r.column_name.lower()).alias("column_name"),
                F.lit(r.rule_type.lower()).alias("rule_type"),
                F.col(f"n{i}").cast("bigint").alias("n_rows"),
                F.format_string("%s (%d rows)", F.lit(r.message), F.col(f"n{i}")).alias("details"),
            )
            for i, r in enumerate(mine)
        ]
        parts.append(counts.select(F.inline(F.array(*entries))))
    if not parts:
        return spark.createDataFrame([], _COUNT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_rule_rows(spark: SparkSession, rules_df: DataFrame, rules: list[Rule],
                      tables: dict[str, DataFrame]) -> DataFrame:
    """Rules that cannot run, with the first failing reason."""
    reasons = validate(spark, rules, tables)
    reason_df = spark.createDataFrame(
        [(k, v) for k, v in sorted(reasons.items())], "rule_id bigint, reason string"
    )
    return rules_df.join(F.broadcast(reason_df), "rule_id").select(
        "rule_id", "table_name", "column_name", "rule_type", "reason"
    )


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per table: key values on two or more rows (all NULL keys form one value) and
    surplus rows.  The group counts are aggregated map-side, so a hot key costs
    one partial count per task."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
        summary = groups.agg(
            F.count_if(F.col("cnt") > 1).alias("duplicate_ids"),
            (F.coalesce(F.sum("cnt"), F.lit(0)) - F.count(F.lit(1))).alias("surplus_rows"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("duplicate_ids").cast("bigint"),
                F.col("surplus_rows").cast("bigint"),
                F.when(
                    F.col("duplicate_ids") > 0,
                    F.format_string("Found %d duplicate IDs", F.col("duplicate_ids")),
                ).alias("details"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_groups(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Every key held by two or more rows: rows in the group and distinct versions."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("cnt"))
        groups = versions.groupBy(key).agg(
            F.sum("cnt").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
        ).filter(F.col("n_rows") > 1)
        parts.append(
            groups.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("n_rows").cast("bigint"),
                F.col("n_versions").cast("bigint"),
                (F.col("n_versions") == 1).alias("exact_copies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct whole rows and rows repeating another."""
    parts = []
    for name, df in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("cnt"))
        s = versions.agg(
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        parts.append(
            s.select(
                F.lit(name).alias("table_name"), "n_rows", "distinct_rows",
                (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (anti join; AQE
    splits a hot reference value across tasks)."""
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(
        keys, F.col(fk) == F.col("_pk"), "left_anti"
    )


def reference_summary(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """One row: child rows, NULL references, orphan rows and distinct orphan values.

    Child values are counted first (map-side), so the anti join sees each distinct
    value once and a hot value cannot skew it.
    """
    totals = child.agg(
        F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col(fk).isNull()).alias("null_refs")
    )
    values = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_v")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    orphans = values.join(keys, F.col("_v") == F.col("_pk"), "left_anti").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )
    return totals.crossJoin(orphans).select(
        F.col("child_rows").cast("bigint"), F.col("null_refs").cast("bigint"),
        F.col("orphan_rows").cast("bigint"), F.col("orphan_values").cast("bigint"),
    )


@dataclass(frozen=True)
class Constraint:
    column: str
    kind: str  # 'NOT NULL', 'UNIQUE', 'CHECK', 'MAX LENGTH'
    check: str | None = None  # SQL condition for CHECK
    max_length: int | None = None


def constraint_violations(df: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """Violations per (column, constraint): NOT NULL counts NULLs, UNIQUE counts
    non-NULL values on two or more rows, CHECK counts rows where the condition is
    false (NULL passes), MAX LENGTH counts longer values.  Row-level counts share
    one aggregation; all UNIQUE columns share one shuffle."""
    row_level = [c for c in constraints if c.kind != "UNIQUE"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(row_level):
        col = F.col(c.column)
        if c.kind == "NOT NULL":
            cond = col.isNull()
        elif c.kind == "CHECK":
            cond = F.coalesce(~F.expr(c.check), F.lit(False))
        elif c.kind == "MAX LENGTH":
            cond = F.coalesce(F.length(col) > c.max_length, F.lit(False))
        else:
            raise ValueError(c.kind)
        aggs.append(F.count_if(cond).alias(f"v{i}"))
    base = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("constraint_type"),
                 F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, c in enumerate(row_level)
    ]
    rows_part = base.select(F.col("rows").cast("bigint").alias("rows"), F.inline(F.array(*entries)))
    uniques = [c for c in constraints if c.kind == "UNIQUE"]
    if not uniques:
        return rows_part.select("column_name", "constraint_type", "violations", "rows")
    stacked = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c.column).alias("column_name"), F.col(c.column).cast("string").alias("v"))
            for c in uniques
        ]))
    ).filter(F.col("v").isNotNull())
    repeated = (
        stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("violations"))
    )
    names = df.sparkSession.createDataFrame([(c.column,) for c in uniques], "column_name string")
    uniq = names.join(repeated, "column_name", "left").select(
        "column_name", F.lit("UNIQUE").alias("constraint_type"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    ).crossJoin(base.select(F.col("rows").cast("bigint").alias("rows")))
    return rows_part.select("column_name", "constraint_type", "violations", "rows").unionByName(uniq)


def invalid_rule_errors(bad: DataFrame) -> DataFrame:
    """Error-log rows (context, error) for invalid rules."""
    return bad.select(
        F.format_string("RULE_%d", F.col("rule_id")).alias("context"),
        F.format_string(
            "Rule %d on %s.%s (%s) cannot run: %s", F.col("rule_id"), F.col("table_name"),
            F.col("column_name"), F.col("rule_type"), F.col("reason"),
        ).alias("error"),
    )


def failed_rules(df: DataFrame, rules: list[Rule]) -> "Column":
    """array<bigint> of the ids of ``rules`` a row breaks, ascending, no repeats."""
    if not rules:
        return F.array().cast("array<bigint>")
    marks = [F.when(violation(r, df), F.lit(r.rule_id).cast("bigint")) for r in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*marks))))


def quarantine(spark: SparkSession, df: DataFrame, table_name: str, rules: list[Rule],
               tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows passing every valid rule of ``table_name`` and
    quarantined rows carrying ``failed_rules``."""
    invalid = validate(spark, rules, tables)
    mine = [r for r in rules if r.rule_id not in invalid and r.table_name.lower() == table_name.lower()]
    tagged = df.withColumn("failed_rules", failed_rules(df, mine))
    clean = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    return clean, tagged.filter(F.size("failed_rules") > 0)
