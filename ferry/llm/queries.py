"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row for each document of
``documents``, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .decontamination import benchmark_hits
from .jaccard_join import near_copies
from .license_notices import scan_licenses
from .personal_data import KINDS, find_personal_data
from .phrase_stripes import count_phrases, rank_collocations
from .quality_ranking import CUT_SCORE, score_quality, train_quality
from .samples import held_out
from .shuffle_shards import assign_shards
from .source_mix import mix_sources
from .spot_signatures import fingerprint_documents, near_fingerprints, with_classes
from .token_store import read_store, write_store
from .toxic_spans import tag_toxic_spans, train_spans
from .whitening import fit_whitening, on_grid, whiten


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a global shuffle over 24 shards."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(sized, 24, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight 5, 2, 1 takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words shared with ``benchmark``."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from pairs of labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, with its offending spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_spans(docs, read_table(spark, data_dir, "labels"))
    return tag_toxic_spans(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and reworded license notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness and the class of near documents."""
    docs = read_table(spark, data_dir, "documents")
    return with_classes(fingerprint_documents(docs), near_fingerprints(docs)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        "class_id", "copies", "links")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's token ids lie in a compressed store, as read back from it.

    The vocabulary file is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    folder = run_folder(spark, "token-store")
    write_store(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_store(spark, folder)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document (five-word shingles, similarity 0.8), with its links."""
    return near_copies(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document, as spans written kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def written(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*[F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"])) for k in kinds]), ",")

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(written(KINDS[:4]), 256).alias("base_sha256"), written(KINDS).alias("spans"),
                        sum(F.size(k) for k in KINDS).cast("long").alias("n_found"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on its 16 strongest components, one row for each."""
    grid = on_grid(read_table(spark, data_dir, "embeddings"))
    return whiten(grid, fit_whitening(spark, grid))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two and three words of each language in ``documents``."""
    return rank_collocations(count_phrases(spark, read_table(spark, data_dir, "documents")))
