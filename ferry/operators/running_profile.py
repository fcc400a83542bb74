"""Column profiles that grow with each day's files without reading earlier files again.

Each file is profiled once: live records and, for each field, filled values and a distinct-count
sketch.  Profiles are kept in a folder; those of any set of files merge into the profile of all
their records, in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import dbf
from ..sources.store import TableStore

SKETCH_BITS = 14  # a relative error of about 0.8%; small counts are exact
PROFILES = "table_name string, path string, run_date date, rows long, field_name string, filled long, sketch binary"


def profile_files(files: DataFrame) -> DataFrame:
    """One profile row for each named field of every readable file (columns of ``PROFILES``)."""
    fields = dbf.headers(files, keep_content=False).select(
        "table_name", "path", F.to_date("modification_time").alias("run_date"),
        F.explode(F.array_distinct(F.transform(F.filter("fields", lambda f: f["field_name"].isNotNull()), lambda f: F.upper(f["field_name"])))).alias("field_name"))
    texts = dbf.cleaned_fields(files).groupBy("path", F.upper("field_name").alias("field_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("text").alias("filled"),
        F.hll_sketch_agg("text", F.lit(SKETCH_BITS)).alias("sketch"))
    return fields.join(texts, ["path", "field_name"], "left").select(
        "table_name", "path", "run_date", F.coalesce("rows", F.lit(0)).alias("rows"), "field_name",
        F.coalesce("filled", F.lit(0)).alias("filled"), "sketch")


class ProfileStore:
    """The profiles of all files seen so far, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, TableStore(spark, f"{root.rstrip('/')}/profiles")

    def profiles(self) -> DataFrame:
        runs = self.store.manifest().values()
        return self.spark.read.schema(PROFILES).parquet(*runs) if runs else self.spark.createDataFrame([], PROFILES)

    def add(self, files: DataFrame) -> None:
        """Profile the files not seen before.  They count once all their profiles are written."""
        seen = F.broadcast(self.profiles().select("path").distinct())  # names only, so that no file's content is shuffled
        new = files.join(seen, "path", "left_anti")
        self.store.write(f"run-{uuid.uuid4().hex[:12]}", profile_files(new))
        self.store.publish()


def profile_by_day(profiles: DataFrame) -> DataFrame:
    """For each day on which a table has files: the profile of each field over all files so far.

    Returns run_date, table_name, field_name, rows, filled and approx_distinct.
    """
    so_far = lambda *by: Window.partitionBy(*by).orderBy("run_date")
    per_file = profiles.groupBy("table_name", "run_date", "path").agg(F.max("rows").alias("rows"))
    days = per_file.groupBy("table_name", "run_date").agg(F.sum("rows").alias("rows")).withColumn(
        "rows", F.sum("rows").over(so_far("table_name")))
    daily = profiles.groupBy("table_name", "field_name", "run_date").agg(
        F.sum("filled").alias("filled"), F.hll_union_agg("sketch").alias("sketch"))
    first = daily.groupBy("table_name", "field_name").agg(F.min("run_date").alias("first"))
    grid = days.join(first, "table_name").where(F.col("run_date") >= F.col("first")).join(
        daily, ["table_name", "field_name", "run_date"], "left")
    by_field = so_far("table_name", "field_name")
    return grid.select(
        "run_date", "table_name", "field_name", "rows", F.sum("filled").over(by_field).alias("filled"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_field)), F.lit(0)).cast("double").alias("approx_distinct"))
