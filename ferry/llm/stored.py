"""Intermediate tables of operators that run in many steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a table below the checkpoint folder and reads it back.

    A written table no longer needs the shuffle files behind it; inside this block Spark
    removes them as soon as the table is complete, instead of some time after.
    """
    folder, before, steps = run_folder(spark, label), spark.conf.get(_CLEANUP), iter(range(1 << 30))

    def store(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    spark.conf.set(_CLEANUP, "true")
    try:
        yield store
    finally:
        spark.conf.set(_CLEANUP, before)
