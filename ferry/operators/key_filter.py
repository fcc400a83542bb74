"""Splitting a large table by whether its keys may occur in another one, without shuffling it.

A join shuffles every row of a table to match it, though most rows of a staging table have no
counterpart in a load.  Here the other table's keys are hashed into bitmaps of a bounded size,
small enough to broadcast.  A row whose bit is not set has no counterpart for certain; only
the rest, the rows with one and a few whose hashes collide, need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 26  # 8 MiB of bitmaps; more keys only mean more collisions
BITS_PER_KEY = 16


def split_by_keys(df: DataFrame, keys: DataFrame, key: str, expected: int) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may be in ``keys``, and rows whose key is not.

    ``expected`` is about how many keys there are; it only sets the size of the bitmaps."""
    bits = min(1 << max(15, (BITS_PER_KEY * expected).bit_length()), MAX_BITS)

    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits)) + 1

    taken = slot(F.col(key))
    bitmaps = keys.filter(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(taken).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(taken)).alias("_bitmap"))

    # Equal keys must have equal hashes, so both are hashed as the same type.
    mine = slot(F.col(key).try_cast(keys.schema[key].dataType))
    position = F.bitmap_bit_position(mine)
    byte = F.conv(F.hex(F.col("_bitmap").substr((F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(mine)).join(F.broadcast(bitmaps), "_bucket", "left").withColumn(
        "_may_match", F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
    return tuple(marked.filter(part).select(*df.columns) for part in (F.col("_may_match"), ~F.col("_may_match")))
