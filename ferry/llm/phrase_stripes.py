"""Collocations: phrases of two and three words that occur together more than their parts suggest.

Phrases are counted in stripes.  A stripe belongs to a prefix (no word, one word or two
words) and counts each word that follows it.  Tasks count their own texts into stripes,
stripes of one prefix are merged entry by entry, and the merged table holds all that the
ranking needs: the counts of phrases, of their parts and of their extensions.

Stripes are built one prefix length after the other.  A phrase can only be frequent if the
phrases inside it are, so each step skips prefixes and endings that the step before found
to be rare.  It does so with a bit table of fixed size: on a larger corpus the table rules
out less, but never a frequent phrase.  Prefixes that hold a large share of all words are
spread over several stripes by their next word.

Words are cut at spaces and tabs, and no phrase crosses ``. , ; : ! ?`` or a line break.
The letters A to Z count as a to z.  Null and empty texts hold no words; a null language
counts as ``und``.  Repeated rows count each time, ids are not used, and a table without
frequent phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .word_arrays import mix, pieces

_U = np.uint64
BITS = 26  # the bit table of frequent phrases has 2 ** BITS places
HOT_SHARE = 1000  # a prefix is spread if it has more than 1/HOT_SHARE of all words
SPREAD = 1024  # most stripes of one prefix
_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_LOWER = bytes(10 if b in _BREAKS else 32 if b in _SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))

STRIPE = "lang string, prefix string, part int, next array<string>, counts array<long>"
COUNTS = "lang string, prefix string, next string, phrase string, n long, size int"


def _hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string.  Equal hashes of unlike strings never change a count."""
    strings = strings.cast(pa.large_string())
    if not len(strings):
        return np.zeros(0, _U)
    _, offsets, content = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(content, np.uint8)[ends[0] : ends[-1]] if content else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    powers = np.multiply.accumulate(np.full(int(np.diff(ends).max()) + 1, 0x9E3779B97F4A7C15, _U))
    inside = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum((data + _U(1)) * powers[inside], dtype=_U)])
    return mix(sums[ends[1:]] - sums[ends[:-1]])


def _place(words: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """The place of a phrase of a language in the bit table, from the hashes of both."""
    return (mix(words ^ (lang * _U(3))) >> _U(64 - BITS)).astype(np.int64)


def _marked(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 3] >> (place & 7)) & 1 == 1


def _phrase_hash(parts: list[np.ndarray]) -> np.ndarray:
    """The hash of a phrase from those of its words."""
    out = np.zeros(len(parts[0]), _U)
    for part in parts:
        out = mix(out * _U(31) + part)
    return out


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of some texts, and for each word its run (no phrase leaves it) and its text's number."""
    none, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(none), none, end)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2].to_pybytes().translate(_LOWER), np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    run = np.searchsorted(np.flatnonzero(data == 10), starts)
    return words.dictionary_encode(), run, np.searchsorted(ends, starts, "right") - 1


def _stripes(size: int, frequent: np.ndarray | None, hot: dict[tuple[str, str], int],
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns (lang, text) batches into stripes whose prefixes have ``size`` words."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs = batch.column("lang").dictionary_encode()
        coded, run, text_of = _split(batch.column("text"))
        vocabulary, code = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        lang = np.asarray(langs.indices).astype(np.int64)[text_of]
        first = np.flatnonzero(run[: len(run) - size] == run[size:]) if size else np.arange(len(run))
        if size and len(first):
            hashes, of_lang = _hashes(vocabulary)[code], _hashes(langs.dictionary)[lang]
            for skip in (0, 1):
                inner = _phrase_hash([hashes[first + skip + k] for k in range(size)])
                first = first[_marked(frequent, _place(inner, of_lang[first]))]
        # Number the distinct prefixes, then the distinct pairs of prefix and next word.
        prefix, at = lang[first], first
        for k in range(size):
            _, at, prefix = np.unique(prefix * len(vocabulary) + code[first + k], return_index=True, return_inverse=True)
        if not size:
            _, at, prefix = np.unique(prefix, return_index=True, return_inverse=True)
        pairs, counts = np.unique(prefix * max(1, len(vocabulary)) + code[first + size], return_counts=True)
        prefix, following = np.divmod(pairs, max(1, len(vocabulary)))
        begin = first[at]
        names = langs.dictionary.take(pa.array(lang[begin])).cast(pa.string())
        texts = [vocabulary.take(pa.array(code[begin + k])).cast(pa.string()) for k in range(size)]
        phrases = pc.binary_join_element_wise(*texts, " ") if size else pa.array([""] * len(begin), pa.string())
        # Entries of spread prefixes go to the part that their next word names.
        parts = np.full(len(begin), SPREAD if not size else 1)
        if hot:
            keys = pc.binary_join_element_wise(names, phrases, "\n")
            for i in np.flatnonzero(pc.is_in(keys, pa.array([f"{a}\n{b}" for a, b in hot]))):
                parts[i] = hot[names[i].as_py(), phrases[i].as_py()]
        part = np.zeros(len(prefix), np.int64)
        spread = np.flatnonzero(parts[prefix] > 1)
        if len(spread):
            part[spread] = _hashes(vocabulary)[following[spread]] % parts[prefix[spread]].astype(_U)
        order = np.lexsort([part, prefix])
        prefix, part = prefix[order], part[order]
        new = np.flatnonzero(np.diff(prefix * SPREAD + part, prepend=-1))
        offsets = pa.array(np.append(new, len(prefix)), pa.int32())
        owner = pa.array(prefix[new])
        return pa.RecordBatch.from_arrays([
            names.take(owner), phrases.take(owner), pa.array(part[new], pa.int32()),
            pa.ListArray.from_arrays(offsets, vocabulary.take(pa.array(following[order])).cast(pa.string())),
            pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int64()))], ["lang", "prefix", "part", "next", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most_bytes=1 << 24):
                made = count(piece)
                for start in range(0, len(made), 50_000):
                    yield made.slice(start, 50_000)

    return run


def _merged(stripes: DataFrame) -> DataFrame:
    """One row for each entry of the merged stripes: lang, prefix, next and n.

    Whole stripes are shuffled; their entries are taken apart and added where they meet.
    """
    entries = stripes.repartition("lang", "prefix", "part").select(
        "lang", "prefix", "part", F.explode(F.arrays_zip("next", "counts")).alias("e"))
    return entries.groupBy("lang", "prefix", "part", F.col("e.next").alias("next")).agg(F.sum("e.counts").alias("n")).drop("part")


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bit table of (lang, phrase) rows of equal word count; its size does not depend on their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase"), " ")
            size = pc.max(pc.list_value_length(words)).as_py() or 1
            flat = _hashes(pc.list_flatten(words))
            inner = _phrase_hash([flat[k::size] for k in range(size)])
            yield pa.RecordBatch.from_arrays([pa.array(_place(inner, _hashes(batch.column("lang"))) + 1)], ["place"])

    place = F.col("place")
    rows = phrases.select("lang", "phrase").mapInArrow(places, "place long").groupBy(
        F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(1 << (BITS - 3), np.uint8)
    for bucket, bits in rows.collect():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def count_phrases(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10,
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times in their language.

    Returns lang, size (words in the phrase), prefix, next (the last word), phrase and n.
    The phrase of no words has size 0 and n, the number of all words of the language.
    The table is written below the checkpoint folder.
    """
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "next")
    frequent, hot = None, {}
    for size in range(longest):
        packed = None if frequent is None else spark.sparkContext.broadcast(frequent)

        def stripes(batches: Iterator[pa.RecordBatch], size: int = size, packed=packed, hot: dict = hot) -> Iterator[pa.RecordBatch]:
            return _stripes(size, None if packed is None else packed.value, hot)(batches)

        merged = _merged(texts.mapInArrow(stripes, STRIPE))
        if not size:
            merged.write.parquet(f"{folder}/words")
            merged = spark.read.schema("lang string, prefix string, next string, n long").parquet(f"{folder}/words")
            merged.groupBy("lang").agg(F.sum("n").alias("n")).select(
                "lang", F.lit("").alias("prefix"), F.lit("").alias("next"), F.lit("").alias("phrase"), "n",
            ).write.parquet(f"{folder}/counts/size=0")
        merged.where(F.col("n") >= least).select("lang", "prefix", "next", phrase.alias("phrase"), "n").write.parquet(
            f"{folder}/counts/size={size + 1}")
        if size + 1 < longest:
            known = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
            found = known.where(F.col("size") == size + 1)
            total = known.where(F.col("size") == 0).agg(F.sum("n")).first()[0] or 0
            # Fewer than HOT_SHARE phrases can each hold more than 1/HOT_SHARE of all words.
            hot = {(r["lang"], r["phrase"]): min(SPREAD, 2 + r["n"] * HOT_SHARE // total)
                   for r in found.where(F.col("n") > total // HOT_SHARE).collect()}
            frequent = _bit_table(found)
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1000000).cast("decimal(7,0)"), wide(left) * wide(right))


def rank_collocations(counts: DataFrame, most: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of two and three words for each language.

    ``counts`` comes from ``count_phrases``.  A phrase is scored by its count against those
    of its two parts, at the cut where that is lowest.  A phrase is left out if a longer one
    around it has ``covered_percent`` of its occurrences.  Equal scores are ordered by count,
    then by phrase.  Returns lang, rank, phrase, a (its count), l and r (those of its parts), n
    (all words of the language) and score.
    """
    of = {size: counts.where(F.col("size") == size) for size in range(4)}
    def with_count(rows: DataFrame, phrases: DataFrame, phrase: Column, name: str) -> DataFrame:
        known = phrases.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name))
        return rows.withColumn("_part", phrase).join(known, ["lang", "_part"]).drop("_part")

    first, rest = F.substring_index("phrase", " ", 1), F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    pairs = with_count(with_count(of[2], of[1], F.col("prefix"), "l"), of[1], F.col("next"), "r")
    pairs = pairs.withColumn("score", _score(F.col("n"), F.col("l"), F.col("r")))
    triples = of[3]
    for phrases, part, name in ((of[1], first, "l1"), (of[2], rest, "r1"), (of[2], F.col("prefix"), "l2"), (of[1], F.col("next"), "r2")):
        triples = with_count(triples, phrases, part, name)
    cut = [_score(F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")) for k in (1, 2)]
    early = F.col("s1") <= F.col("s2")
    triples = triples.withColumns({"s1": cut[0], "s2": cut[1]}).withColumns({
        "l": F.when(early, F.col("l1")).otherwise(F.col("l2")), "r": F.when(early, F.col("r1")).otherwise(F.col("r2")),
        "score": F.least("s1", "s2")})
    around = of[3].select("lang", F.explode(F.array(F.col("prefix"), rest)).alias("phrase"), F.col("n").alias("m"))
    around = around.groupBy("lang", "phrase").agg(F.max("m").alias("m"))
    open_pairs = pairs.join(around, ["lang", "phrase"], "left").where(
        F.col("m").isNull() | (F.col("m") * 100 < F.col("n") * covered_percent))
    columns = ["lang", "phrase", F.col("n").alias("a"), "l", "r", "score"]
    ranked = open_pairs.select(*columns).unionByName(triples.select(*columns))
    # Each part of a language keeps its best first, so that no task sorts a whole language.
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))], ["lang"]):
        best = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(of[0].select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
