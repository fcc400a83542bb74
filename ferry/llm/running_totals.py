"""Running totals and row numbers over whole tables without one global sort.

Rows are ordered by a 64-bit hash.  Its leading bits cut the order into slices of
about equal size, each slice is summed, and a row's total is its slice's start plus
a window inside the slice.  A group holding most rows is spread like all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 1000
MOST_SLICE_BITS = 16


def slice_of(order: Column, rows: int) -> Column:
    """The slice of a 64-bit hash: its leading bits, more of them for more rows."""
    bits = min(MOST_SLICE_BITS, max(1, math.ceil(math.log2(max(rows, 1) / ROWS_PER_SLICE + 1))))
    return F.shiftrightunsigned(order, 64 - bits)


def total_before(rows: DataFrame, value: str, order: str, ties: list[str], n_rows: int,
                 group: str | None = None, out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows (of the same group).

    ``order`` is a 64-bit hash column, ``ties`` order rows with equal hashes, and
    ``n_rows`` is the table's number of rows.  ``value`` and ``group`` hold no null.
    """
    groups = [group] if group else []
    sliced = rows.withColumn("_slice", slice_of(F.col(order), n_rows))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*groups, "_slice").agg(F.sum(value).alias("_sum")).select(
        *groups, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [*groups, "_slice"])
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_slice", "_start", "_inside")
    )
