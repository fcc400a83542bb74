"""Token ids of a corpus in compressed blocks, written and read in parallel.

Documents are sorted by key over range partitions, tokenized and packed into blocks.
Ids are counted over the whole corpus, and every block is coded with that one table.  A
store is a folder with two Parquet tables: ``frequencies`` and ``blocks``.  Blocks are
ordered by (part, block); each has its documents' keys and lengths, and a checksum.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .interleaved_codes import Block, FrequencyTable, decode, encode

BLOCK_IDS = 1 << 18
MOST_CACHED = 500_000

_WORDS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_UNUSUAL = re.compile("['ªºµ²³¹¼½¾\x1c-\x1f]|<\\|")
_loaded: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Encodes texts word by word with a word-level BPE file, remembering words.

    The vocabulary's words never span white space, so a text's ids are those of its words.
    Plain Latin-1 texts are cut into words, digits and symbols as the file's own rule does;
    in others only white space separates, and the library cuts further.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.ids: dict[str, bytes] = {}
        size = self.library.get_vocab_size()
        self.ends = np.array([(self.library.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer for each file and process, kept for later tasks."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        text, plain = text.replace("\n", " "), not _UNUSUAL.search(text)
        if plain and not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                plain = False
        parts = _WORDS.findall(text.lower()) if plain else [w for w in text.split(" ") if w]
        try:
            return b"".join(map(self.ids.__getitem__, parts))
        except KeyError:
            self._learn({w for w in parts if w not in self.ids}, parts, plain)
            return b"".join(map(self.ids.__getitem__, parts))

    def _learn(self, new: set[str], parts: list[str], plain: bool) -> None:
        if len(self.ids) + len(new) > MOST_CACHED:
            # Frequent words are met early: keep those.
            self.ids = dict(islice(self.ids.items(), MOST_CACHED // 2))
            new = {w for w in parts if w not in self.ids}
        words = list(new)
        if plain:  # one token with a word end for each
            ids = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(words):
                data = ids.tobytes()
                self.ids.update(zip(words, (data[4 * a : 4 * b] for a, b in zip([0, *stops.tolist()], stops.tolist()))))
                return
        for word in words:
            self.ids[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


def write_store(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, key: str = "doc_id",
                text: str = "text") -> None:
    """Tokenize all texts and write them to ``folder``, in ascending order of ``key``.

    ``end_id`` follows each document.  Null texts are empty; null keys come first; repeated
    keys are ordered by text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")).repartitionByRange(
        n, F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "text")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = WordTokenizer.load(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys, lengths, data, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "keys": pa.array([keys], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())), "ids": pa.array([b"".join(data)], pa.binary())})

        for batch in batches:
            for own, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                data.append(words.encode(value.as_py()) + end)
                keys.append(own)
                lengths.append(len(data[-1]) // 4)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    keys, lengths, data, size, number = [], [], [], 0, number + 1
        if keys:
            yield block()

    plain = run_folder(spark, "token-ids")
    in_order.mapInArrow(packed, "part int, block int, keys array<long>, lengths array<long>, ids binary").write.option(
        "compression", "zstd").parquet(plain)
    blocks = spark.read.parquet(plain)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
                total = own + np.pad(total, (0, len(own) - len(total))) if len(own) > len(total) else total + np.pad(own, (0, len(total) - len(own)))
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "count": pa.array(total[used], pa.int64())})

    counts = blocks.select("ids").mapInArrow(counted, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = np.asarray(counts.column("id"))
    by_id = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    by_id[ids] = np.asarray(counts.column("count"))
    table = FrequencyTable.from_counts(by_id)
    spark.createDataFrame(pa.table({"id": np.arange(len(by_id)), "frequency": table.frequency.astype(np.int64)})).coalesce(1).write.parquet(
        f"{folder}/frequencies")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1)
                data = own.column("ids")[0].as_py()
                b = encode(np.frombuffer(data, "<u4"), table)
                yield pa.RecordBatch.from_arrays([
                    *own.columns[:4], pa.array([b.n], pa.int64()), pa.array([b.lanes], pa.int32()), pa.array([b.every], pa.int32()),
                    pa.array([b.states.tobytes()]), pa.array([b.offsets.tolist()], pa.list_(pa.int64())), pa.array([b.words.tobytes()]),
                    pa.array([zlib.crc32(data)], pa.int64())], names=_BLOCK_COLUMNS)

    blocks.mapInArrow(coded, "part int, block int, keys array<long>, lengths array<long>, n_ids long, lanes int, every int, "
                      "states binary, offsets array<long>, words binary, checksum long").write.option(
        "compression", "uncompressed").parquet(f"{folder}/blocks")


_BLOCK_COLUMNS = ["part", "block", "keys", "lengths", "n_ids", "lanes", "every", "states", "offsets", "words", "checksum"]


def read_store(spark: SparkSession, folder: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The documents of a store: ``key``, start, n_tokens, ids_crc32 and, on request, ids.

    ``start`` counts the ids of all documents before.  A block whose ids do not match its
    checksum fails the job.
    """
    frequencies = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()
    table = FrequencyTable(np.asarray(frequencies.column("frequency")))
    blocks = spark.read.parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                block = Block(r["n_ids"], r["lanes"], r["every"], np.frombuffer(r["states"], np.uint64).reshape(-1, r["lanes"]),
                              np.array(r["offsets"]), np.frombuffer(r["words"], np.uint32))
                data = decode(block, table).astype("<u4").tobytes()
                if zlib.crc32(data) != r["checksum"]:
                    raise ValueError(f"block {r['block']} of part {r['part']} is damaged")
                ends = np.cumsum(r["lengths"])
                starts = ends - r["lengths"]
                own = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = {"part": np.full(len(own), r["part"], np.int32), "block": np.full(len(own), r["block"], np.int32),
                           key: pa.array(r["keys"], pa.int64()), "inside": starts, "n_tokens": np.array(r["lengths"]),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
                yield pa.record_batch(columns | ({"ids": [np.frombuffer(x, "<u4").astype(np.int64) for x in own]} if with_ids else {}))

    rows = blocks.mapInArrow(documents, f"part int, block int, `{key}` long, inside long, n_tokens long, ids_crc32 long"
                             + ", ids array<long>" * with_ids)
    sizes = blocks.select("part", "block", "n_ids")
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.groupBy("part").agg(F.sum("n_ids").alias("all")).select("part", F.coalesce(F.sum("all").over(parts), F.lit(0)).alias("parts"))
    starts = sizes.withColumn("blocks", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0))).join(before, "part").select(
        "part", "block", (F.col("parts") + F.col("blocks")).alias("first"))
    return rows.join(starts, ["part", "block"]).select(
        key, (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
