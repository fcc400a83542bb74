"""Find and remove benchmark passages in training documents.

A passage counts when a window of ten consecutive words of a benchmark item occurs in a
document.  The windows form a hash set that is broadcast while its measured size allows,
and shuffled otherwise.

Ten words in a row always hold five whose position is a multiple of five.  So a document
is first scanned in steps of five words, and only documents with such a hit have all their
windows compared, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .word_columns import split_documents, text_hash, words

MOST_BROADCAST_WINDOWS = 2_000_000


def _runs(words_: Column, length: int, every: int = 1) -> Column:
    """(start, words joined by a blank) of runs of ``length`` words, from every n-th word."""
    last = F.size(words_) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(every)),
        lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words_, i + 1, length), " ").alias("run"))))


def _run_hashes(words_: Column, length: int, every: int = 1) -> Column:
    last = F.size(words_) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(every)),
        lambda i: F.xxhash64(F.slice(words_, i + 1, length)))).otherwise(F.array().cast("array<bigint>"))


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= MOST_BROADCAST_WINDOWS else table


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
                   text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    Returns ``key``, n_words, n_hit (words inside any occurrence), n_items and items (the
    sorted item ids, as strings).  An item of fewer than ``window`` words is one window; an
    item without words, or null, is none.  Documents without words have no hits.  Rows equal
    in key and text are one document; null keys are kept.
    """
    return _hits(docs, benchmark, window, key, text, item, item_text).drop("_text")


def _hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
          text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``benchmark_hits`` with ``_text``, the hash of the document's text."""
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(item_text)).alias("w")).where(
        F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    windows = items.select("item", "length", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("length") + 1),
        lambda i: F.array_join(F.slice("w", i, F.col("length")), " "))).alias("run")).distinct().checkpoint()
    n_windows = windows.count()
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    step = (min(lengths, default=window) + 1) // 2

    split_docs = split_documents(docs, key, text)
    inner = windows.select(F.split("run", " ").alias("w")).select(
        F.explode(_run_hashes(F.col("w"), step)).alias("part")).distinct().withColumn("found", F.lit(1))
    parts = split_docs.select(key, "_text", F.size("w").alias("n_words"), F.posexplode_outer(
        _run_hashes(F.col("w"), step, every=step)).alias("pos", "part"))
    scanned = (
        parts.join(_small(inner, n_windows), "part", "left")
        .where(F.col("found").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .groupBy(key, "_text").agg(F.max("n_words").alias("n_words"), F.max("found").alias("found"))
        .checkpoint()
    )

    suspects = scanned.where("found = 1").select(F.col(key).alias("_key"), F.col("_text").alias("_same"))
    suspect_docs = split_docs.join(suspects, split_docs[key].eqNullSafe(F.col("_key")) & (F.col("_text") == F.col("_same")),
                                   "left_semi").dropDuplicates([key, "_text"])
    occurrences = suspect_docs.select(key, "_text", F.explode(F.flatten(F.array_compact(F.array(
        *[_runs(F.col("w"), n) for n in lengths] or [F.lit(None).cast("array<struct<start:int,run:string>>")])))).alias("r")
    ).select(key, "_text", "r.*").join(
        _small(windows.groupBy("run", "length").agg(F.collect_set("item").alias("items")), n_windows), "run")
    in_text = Window.partitionBy(key, "_text").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hits = (
        occurrences.withColumn("new", F.greatest(
            F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(in_text), F.lit(0)))))
        .groupBy(key, "_text").agg(F.sum("new").alias("n_hit"), F.collect_set("items").alias("items"))
        .select(F.col(key).alias("_key"), F.col("_text").alias("_same"), "n_hit",
                F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    joined = scanned.join(hits, scanned[key].eqNullSafe(hits["_key"]) & (F.col("_text") == F.col("_same")), "left")
    return joined.select(
        key, scanned["_text"], F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Every row is judged by its own text, whether its key is null, repeated or neither.
    """
    hit = _hits(docs, benchmark, key=key, text=text, **options).where("n_hit > 0").select(F.col(key).alias("_key"), "_text").distinct()
    same = docs[key].eqNullSafe(hit["_key"]) & (text_hash(docs[text]) == hit["_text"])
    return docs.join(hit, same, "left_anti")
