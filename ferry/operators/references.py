"""Which columns refer to which others, found from their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows hold each value of each whole-number or text column; NULL and '' are no values.

    Numbers and text are kept apart, as columns ``number`` and ``text``.
    """
    parts = []
    for name, table in tables.items():
        numbers = [f.name for f in table.schema if isinstance(f.dataType, (T.IntegerType, T.LongType))]
        texts = [f.name for f in table.schema if isinstance(f.dataType, T.StringType)]
        entry = lambda c, number, text: F.struct(F.lit(c).alias("column"), number.cast("bigint").alias("number"), text.cast("string").alias("text"))
        entries = [entry(c, F.col(c), F.lit(None)) for c in numbers] + [entry(c, F.lit(None), F.nullif(F.col(c), F.lit(""))) for c in texts]
        if entries:
            parts.append(table.select(F.lit(name).alias("table"), F.inline(F.array(*entries))))
    return reduce(DataFrame.union, parts).where("number is not null or text is not null").groupBy(
        "table", "column", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def foreign_key_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns that share a value, with the evidence for a reference.

    Rows are first counted by value, so a value on many rows costs one entry for each column that
    holds it; pairs are formed between these columns only.
    """
    counts = value_counts(tables)
    column = F.struct("table", "column")
    totals = counts.groupBy(column.alias("c")).agg(
        F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("repeats"))
    held = counts.groupBy("number", "text").agg(F.collect_list(F.struct(column.alias("c"), "n")).alias("by")).where(F.size("by") > 1)
    pairs = held.select("by", F.explode("by").alias("child")).select("child", F.explode("by").alias("parent")).where("child.c != parent.c")
    shared = pairs.groupBy(F.col("child.c").alias("child"), F.col("parent.c").alias("parent")).agg(
        F.count(F.lit(1)).alias("shared_values"), F.sum("child.n").alias("found"))
    return shared.join(totals.withColumnRenamed("c", "child").drop("repeats"), "child").join(
        totals.select(F.col("c").alias("parent"), "repeats"), "parent").select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        F.col("values").alias("child_values"), "shared_values", (F.col("rows") - F.col("found")).alias("orphan_rows"),
        F.col("repeats").alias("parent_repeats"))
