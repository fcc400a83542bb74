"""Export landing dBASE files as SQL text: a key-less CREATE TABLE, then INSERT
statements of up to 200 live rows each, values decoded by each file's own layout.

One scan serves files of any number of layouts: every record is rendered from its
file's descriptors by one array function.  Records are numbered among live ones per
file, grouped by statement (at most ``batch`` rows per group) and joined into its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decode as D
from ..functions.sql import field_literal
from . import landing as L
from .keys import ordinal_positions
from ..sources import dbf

INSERT_BATCH = 200


def statements(files: DataFrame, batch: int = INSERT_BATCH) -> DataFrame:
    """One row per statement: path, stmt_no (0 = CREATE TABLE), text."""
    hdr = dbf.headers(files).withColumn("_named", F.filter("fields", lambda f: f["field_name"].isNotNull()))
    cols = F.array_join(F.transform("_named", lambda f: F.concat(F.lit("`"), f["field_name"], F.lit("`"))), ", ")
    defs = F.array_join(F.transform("_named", lambda f: F.concat(
        F.lit("  `"), f["field_name"], F.lit("` "), D.sql_type(f["field_type"], f["width"], f["decimals"]),
        F.lit(" NULL"))), ",\n")
    ddl = hdr.select(
        "path", F.lit(0).alias("stmt_no"),
        F.concat(F.lit("CREATE TABLE IF NOT EXISTS `"), F.col("table_name"), F.lit("` (\n"), defs,
                 F.lit("\n);\n")).alias("text"),
    )
    live = dbf.records(hdr, extra=["_named"]).filter(~F.col("deleted"))
    literals = F.transform(L.field_values(F.col("_named"), F.col("record")), lambda f: field_literal(f["value"], f["type"]))
    rows = live.select("path", "table_name", "recno", F.concat(F.lit("("), F.array_join(literals, ", "), F.lit(")")).alias("tuple"))
    # Live rows are numbered per file in record order from per-bucket counts, so
    # a very large file is numbered by many tasks.
    numbered = ordinal_positions(rows, "path", "recno", pos_col="_live").withColumn(
        "stmt_no", (F.floor((F.col("_live") - 1) / batch) + 1).cast("int"))
    grouped = numbered.groupBy("path", "stmt_no").agg(
        F.first("table_name").alias("table_name"),
        F.sort_array(F.collect_list(F.struct("recno", "tuple"))).alias("rows"),
    )
    inserts = grouped.join(hdr.select("path", cols.alias("_cols")), "path").select(
        "path", "stmt_no",
        F.concat(F.lit("INSERT INTO `"), F.col("table_name"), F.lit("` ("), F.col("_cols"), F.lit(") VALUES\n  "),
                 F.array_join(F.transform("rows", lambda r: r["tuple"]), ",\n  "), F.lit(";\n")).alias("text"),
    )
    return ddl.unionByName(inserts)


def write_dump(stmts: DataFrame, folder: str) -> None:
    """Write one text file set per source file, statements in stmt_no order."""
    out = stmts.withColumn("file_id", F.substring(F.sha2("path", 256), 1, 16))
    (out.repartition("file_id").sortWithinPartitions("file_id", "stmt_no")
     .select("file_id", "text").write.mode("overwrite").partitionBy("file_id").text(folder))
