"""Versions of keyed rows over time, from every export that carried them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_versions(source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every version of each key in ``source`` (typed rows with lineage), with its validity.

    Per key and export time only the last row (by path, then record number) counts.
    Neighbours in time that agree in all ``columns`` form one version; a value that returns
    later starts a new one.  Output: key, version (from 1), valid_from, valid_to (NULL for
    the latest) and ``columns``.  Rows without a key are left out.

    Rows are reduced to one per key and export time before the window, so a key has at most
    as many rows in it as there are export times, however often the files repeat it.
    """
    others = [c for c in columns if c != key]
    per_time = source.filter(F.col(key).isNotNull()).groupBy(key, "_modified").agg(
        F.max_by(F.struct(*others), F.struct("_path", "_recno")).alias("_row"))
    in_time = Window.partitionBy(key).orderBy("_modified")
    starts = per_time.withColumn("_before", F.lag("_row").over(in_time)).filter(
        F.col("_before").isNull() | ~F.col("_row").eqNullSafe(F.col("_before")))
    return starts.select(
        key, F.row_number().over(in_time).alias("version"), F.col("_modified").alias("valid_from"),
        F.lead("_modified").over(in_time).alias("valid_to"), *[F.col("_row")[c].alias(c) for c in others])
