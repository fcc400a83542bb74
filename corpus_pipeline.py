"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and returns a
table that the next one reads from Parquet; all but the last keep the columns of
``documents``.  ``run`` applies them to the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.decontamination import remove_contaminated
from ferry.llm.jaccard_join import drop_near_copies
from ferry.llm.quality_ranking import CUT_SCORE, score_quality, train_quality
from ferry.llm.shuffle_shards import assign_shards
from ferry.llm.source_mix import repeat_to_mix
from ferry.session import run_folder
from ferry.sources.tables import read_table

N_SHARDS = 24


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, out="_quality").where(F.col("_quality") >= CUT_SCORE).drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return repeat_to_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all rows into shards of equal size."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", remove_benchmark_passages),
    ("mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is written below the checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
