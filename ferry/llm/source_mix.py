"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, repeated a few times.  A document's
virtual finish time is the source's words up to its end, divided by the source's
target, so all sources progress evenly.  The mix is the globally sorted beginning of
all queues, cut where the total budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .running_totals import total_before

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """Targets of sources (``source``, ``source_size``) that share the sum of all sizes.

    Sources take the weights in turn, by name, null last.  No target exceeds
    ``repeats`` times its source's size; what is cut off goes to the others by weight.
    Adds ``queue`` (a number for each source) and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = sizes.withColumn("queue", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.col("queue") % len(weights) + 1).cast("int")))
    # Sources reach their ceiling in ascending order of ceiling / weight.  The share per
    # weight left for the rest is largest where the first source stays below its ceiling.
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), "queue").rowsBetween(
        Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - repeats * F.coalesce(F.sum("source_size").over(fullest), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))
    return (
        weighted.withColumn("_share", left_words / left_weight)
        .withColumn("_share", F.max("_share").over(everything))
        .withColumn("target", F.least(F.col("_share") * F.col("weight"), (repeats * F.col("source_size")).cast("double")))
        .drop("_share", "weight")
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 29,
                carry: Sequence[str] = ()) -> DataFrame:
    """How often each document enters the mix.

    Returns one row for each input row: ``key``, source, size (words; a null text has
    none), source_size, target, copies (0 to ``repeats``), taken (size * copies) and the
    columns named in ``carry``.
    Whole documents are taken.  Documents of sources without any word are taken once.
    Repeated rows are queued separately; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(key).alias(key), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_order"), F.xxhash64(F.col(text)).alias("_tie"), *carry,
    ).checkpoint()
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    ranked = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queued = total_before(ranked, "size", "_order", [key, "_tie"], sized.count(), group="queue").withColumn(
        "_end", F.col("before") + F.col("size")).checkpoint()

    def finish(round_: int):
        late = F.lit(0.0) if round_ == 0 else F.lit(float("inf"))
        return F.when(F.col("target") > 0, (F.col("_end") + round_ * F.col("source_size")) / F.col("target")).otherwise(late)

    entries = queued.select("size", F.explode(F.array(*[finish(k) for k in range(repeats)])).alias("finish"))
    last = _last_finish(entries, queued.agg(F.sum("size")).first()[0] or 0)
    copies = sum((F.when(finish(k) <= last, 1).otherwise(0) for k in range(repeats)), F.lit(0))
    return queued.select(key, "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"), *carry)


def repeat_to_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it.

    Rows with a null or repeated key take part like all others.  Texts are left out while
    the mix is worked out; rows find their copies by a hash of key, source and text, and
    rows equal in all three share theirs out one by one.
    """
    parts = [F.col(c) for c in (key, source, text)]
    marks = [p.isNull() for p in parts]
    hashed = docs.withColumns({"_a": F.xxhash64(*marks, *parts), "_b": F.xxhash64(F.lit(1), *marks, *parts)})
    copies = mix_sources(hashed, key=key, source=source, text=text, carry=["_a", "_b"], **options).groupBy("_a", "_b").agg(
        F.collect_list("copies").alias("_copies"))
    nth = F.row_number().over(Window.partitionBy("_a", "_b").orderBy("_a"))
    return (
        hashed.withColumn("_nth", nth).join(copies.where(F.exists("_copies", lambda n: n > 0)), ["_a", "_b"])
        .select(*docs.columns, F.explode(F.array_repeat(F.lit(1), F.element_at("_copies", F.col("_nth")))).alias("_copy"))
        .drop("_copy")
    )


def _last_finish(entries: DataFrame, budget: int, ranges: int = 4096) -> float:
    """The finish time at which the sorted entries reach the budget.

    Entries are summed in ranges of finish time; only the range in which the budget runs
    out is sorted exactly.
    """
    ranged = entries.where(F.col("finish") < float("inf")).withColumn(
        "_range", F.floor(F.col("finish") * ranges).cast("long"))
    up_to = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (
        ranged.groupBy("_range").agg(F.sum("size").alias("_sum"))
        .select("_range", (F.sum("_sum").over(up_to) - F.col("_sum")).alias("_before"), F.sum("_sum").over(up_to).alias("_total"))
        .where(F.col("_total") >= budget).orderBy("_range").limit(1).first()
    )
    if reached is None:
        return 0.0
    inside = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.where(F.col("_range") == reached["_range"])
        .groupBy("finish").agg(F.sum("size").alias("_sum"))
        .select("finish", (F.sum("_sum").over(inside) + reached["_before"]).alias("_total"))
        .where(F.col("_total") >= budget).agg(F.min("finish")).first()[0]
    )
