"""Export jobs: SQL value tuples of staging rows and SQL dumps of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sql import row_tuple
from ..operators import export as X
from ..session import run_folder
from ..sources.tables import landing_files, read_table


def sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging customer row as a quoted, escaped SQL value tuple."""
    c = read_table(spark, data_dir, "stg_customers")
    return c.select("CUST_ID", row_tuple(c.schema).alias("row_sql"))


def sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing dBASE file as SQL statements; written as text files too."""
    stmts = X.statements(landing_files(spark, data_dir))
    folder = run_folder(spark, "sql-dump")
    stmts.write.mode("overwrite").parquet(f"{folder}/statements")
    written = spark.read.parquet(f"{folder}/statements")
    X.write_dump(written, f"{folder}/text")
    return written
