"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Every row gets a global number; a Feistel network permutes the numbers 0 to n-1,
and the permuted number gives shard and slot by division.  Shard sizes differ by at
most one row, and the place of any row number can be computed without the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running_totals import total_before

ROUNDS = 4


def _step(x: Column, left_size: int, right_size: int, seed: int) -> Column:
    """One pass of the network: a permutation of 0 to left_size * right_size - 1."""
    right = x % right_size
    left = F.call_function("div", x, F.lit(right_size))
    for k in range(ROUNDS):
        left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * k), right), F.lit(left_size))) % left_size
        right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * k + 1), left), F.lit(right_size))) % right_size
    return left * right_size + right


def permuted(x: Column, n: int, seed: int) -> Column:
    """A keyed permutation of the numbers 0 to n-1.

    The network works on a rectangle of a few more numbers than n.  A result outside
    is permuted again until it falls inside; such a walk meets each outside number at
    most once, which bounds its length.
    """
    left_size = math.isqrt(max(n, 1) - 1) + 1
    right_size = -(-max(n, 1) // left_size)
    once = _step(x, left_size, right_size, seed)
    outside = left_size * right_size - n
    if outside <= 0:
        return once
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), once,
                         lambda at, _: F.when(at < n, at).otherwise(_step(at, left_size, right_size, seed)))
    return F.when(once < n, once).otherwise(walked)


def assign_shards(rows: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text",
                  seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to n_shards-1) and ``slot`` (gapless from 0 in each shard).

    All rows are kept, with all their columns except earlier ones named shard or slot.
    Null keys and repeated rows are numbered like any other; rows equal in key and text
    may swap places.  An empty table stays empty.
    """
    n = rows.count()
    keyed = rows.drop("shard", "slot").select(
        "*", F.xxhash64(F.lit(seed), F.col(key)).alias("_order"),
        F.xxhash64(F.col(text)).alias("_tie"), F.lit(1).cast("long").alias("_one"))
    numbered = total_before(keyed, "_one", "_order", ["_tie"], n, out="_row")
    return (
        numbered.withColumn("_place", permuted(F.col("_row"), n, seed))
        .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
        .withColumn("slot", F.call_function("div", F.col("_place"), F.lit(n_shards)))
        .drop("_order", "_tie", "_one", "_row", "_place")
    )
