"""Named parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 1 << 30  # bytes of files in a micro-batch; a larger file forms one alone


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; timestamps stay without time zone."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The saved listing of landing-area files (path, modification_time, length, content)."""
    return read_table(spark, folder, "landing_files")


def all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the landing area and of the branch offices as one listing."""
    return landing_files(spark, folder).unionByName(read_table(spark, folder, "branch_files"))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files.

    Each micro-batch has a fixed cost, such as rewriting the tables it merges into or reporting on
    every state partition, so a batch takes files up to ``BATCH_SIZE`` however small they are.
    The pattern matches the table whether it is one file or a folder of part files.
    """
    schema = read_table(spark, folder, name).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_SIZE).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
