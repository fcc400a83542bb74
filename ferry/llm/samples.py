"""Labelled training samples and the held-out rule that all classifiers share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for about a fifth of all keys; models never see their labels.  False for null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int],
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with their label: at most ``most[value]`` for each label value, picked by key hash.

    Held-out keys and null labels are left out.  Labels are narrowed first, so only the
    sampled documents' texts go further than the scan.
    """
    known = labels.where(~held_out(F.col(key)) & F.col(label).isNotNull()).select(
        key, F.col(label).cast("int").alias("label"))
    picked = None
    for value, count in most.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(count)
        picked = part if picked is None else picked.unionAll(part)
    return docs.select(key, F.col(text).alias("text")).join(picked, key)
