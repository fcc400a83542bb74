"""Near copies among documents: a self-join on the Jaccard similarity of word shingles.

1. Documents with the same shingle set are merged; each set goes on once.
2. MinHash signatures are cut into bands.  Sets that agree in a band are candidates.
3. Candidates compare their signatures a few values at a time.  From the matches so far
   follows the posterior probability of reaching the threshold; where it falls below a
   tolerance, the pair is dropped.
4. The rest are verified exactly on their shingle sets, and links are joined to classes.

Members of a large band group are split into blocks, and each pair of blocks is one unit
of work.  Pairs are made, pruned and counted inside such units and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .word_arrays import mix, pieces, shingles, split_words
from .word_columns import text_hash

BANDS, ROWS = 28, 5
BLOCK = 500
_U = np.uint64
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=_U)) | _U(1)
_SHIFTS = mix(np.arange(1001, 1001 + BANDS * ROWS, dtype=_U))


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` MinHash values that keep a pair.

    With a uniform prior, the similarity after m matches of n has a Beta(m+1, n-m+1)
    distribution; its mass above t equals the chance of at most m successes in n+1 trials.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    hashes, bounds = shingles(words.hashes(), words.bounds, size)
    return [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]


def set_key(shingle_set: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """128 bits that tell a shingle set from all others."""
    return shingle_set.sum(dtype=_U), mix(shingle_set).sum(dtype=_U)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each of the smallest permuted hashes; the sets are not empty."""
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint16)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(((flat * _FACTORS[k] + _SHIFTS[k]) >> _U(32)).astype(np.uint32), starts)
    return out


def _groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4000) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no value of ``key`` is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = np.asarray(table.column(key))
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def prune_pairs(own: np.ndarray, sides: np.ndarray, bands: np.ndarray, ends: np.ndarray, threshold: float,
                tolerance: float, chunk: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may reach the threshold.

    Row i meets the rows after it up to ``ends[i]``, if they lie on another side or if both
    are on side -1.  A pair that agrees in an earlier band is left to the group of that band.
    """
    after, step = ends - np.arange(len(ends)) - 1, 4
    needed = [least_matches((s + 1) * step * ROWS, threshold, tolerance) for s in range(BANDS // step)]
    found, at, totals = [], 0, np.cumsum(after)
    while at < len(after):
        to = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + chunk, "right")))
        a = np.repeat(np.arange(at, to), after[at:to])
        first = np.cumsum(after[at:to]) - after[at:to]
        b = np.arange(len(a)) - np.repeat(first, after[at:to]) + a + 1
        at = to
        kept = (sides[a] != sides[b]) | (sides[a] < 0)
        a, b, matches = a[kept], b[kept], 0
        for s in range(BANDS // step):
            same = (own[a, s * step * ROWS : (s + 1) * step * ROWS] == own[b, s * step * ROWS : (s + 1) * step * ROWS])
            matches = matches + same.sum(1)
            agreed = same.reshape(-1, step, ROWS).all(2) & (np.arange(s * step, (s + 1) * step) < bands[a][:, None])
            kept = ~agreed.any(1) & (matches >= needed[s])
            a, b, matches = a[kept], b[kept], matches[kept]
        found.append((a, b))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of common elements of each pair of sets."""
    values, number = np.unique(np.concatenate(sets), return_inverse=True)
    if len(values) * len(sets) > 1 << 28:  # long texts: merge pair by pair
        return np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)])
    member = np.zeros((len(sets), len(values)), bool)
    member[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), number] = True
    bits = np.packbits(member, axis=1)
    width = max(1, (1 << 24) // bits.shape[1])
    return np.concatenate([np.bitwise_count(bits[a[i : i + width]] & bits[b[i : i + width]]).sum(1)
                           for i in range(0, len(a), width)])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that each of n rows is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each connected component, for all nodes of ``edges``.

    ``edges`` has columns node and root with root < node.  Neighbours are attached to the
    smallest one in turns, from above and from below, until every component is a star.
    """
    edges, before = edges.distinct().checkpoint(), None
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
        edges = small.select("e.*").where("node != root").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-4,
                key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The class of near copies of every document.

    Returns ``key``, class_id (the smallest key that the document is linked with, directly or
    through others), copies (documents with the same shingles, itself included) and links
    (other shingle sets with a Jaccard similarity of at least ``threshold``).  A text of fewer
    than ``size`` words is one shingle.  Texts without words are alike if they are equal; null
    counts as empty.  Keys are integers and may repeat or be null; class_id is null if all keys of
    a class are.  Columns named in ``keep`` are returned too, and then ``class``, a number of the
    class that no other class has.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), text_hash(F.col(text)).alias("same"), *keep)
    carried = ["id", "same", *keep]

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                sets = shingle_sets(part.column("text"), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                rows: list[bytes | None] = [None] * len(sets)
                for i, row in zip(full, signatures([sets[i] for i in full]) if full else ()):
                    rows[i] = row.tobytes()
                keys = np.array([set_key(s) if len(s) else
                                 np.frombuffer(blake2b(text.as_py().encode(), digest_size=16).digest(), _U)
                                 for s, text in zip(sets, part.column("text"))], _U).view(np.int64)
                yield pa.record_batch({c: part.column(c) for c in carried} | {
                    "a": keys[:, 0], "b": keys[:, 1], "signature": pa.array(rows, pa.binary())})

    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in carried)
    prints = source.where(F.length("text") > 0).mapInArrow(printed, f"{schema}, a long, b long, signature binary")
    wordless = source.where(F.coalesce(F.length("text"), F.lit(0)) == 0).select(
        *carried, F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(None).cast("binary").alias("signature"))
    members = prints.unionAll(wordless).checkpoint()
    # Keys may repeat, so each shingle set gets a number of its own; below, ``id`` is that number.
    sets = members.groupBy("a", "b").agg(
        F.min("id").alias("first"), F.min(F.struct("id", "same")).alias("one"), F.count("*").alias("copies"),
        F.min("signature").alias("signature")).withColumn(
        "set", F.monotonically_increasing_id()).checkpoint()
    nodes = sets.where("signature is not null").select(F.col("set").alias("id"), "signature")

    width = 2 * ROWS
    bands = nodes.select("id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])).alias("band", "value"))
    repeated = bands.groupBy("value").agg(F.count("*").alias("size")).where("size > 1").withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    units = bands.join(repeated, "value").withColumn("own", own).select(
        "id", "band", "value", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    units = units.select(
        "id", "band", F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        F.col("own").alias("side"))

    def pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "unit"):
            unit, ids, side = (np.asarray(table.column(c)) for c in ("unit", "id", "side"))
            starts = _starts(unit)
            sizes = np.diff(np.append(starts, len(unit)))
            # A unit of one block compares all its rows, one of two blocks only across them.
            alone = np.minimum.reduceat(side, starts) == np.maximum.reduceat(side, starts)
            side = np.where(np.repeat(alone, sizes), -1, side)
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(unit), -1)
            a, b = prune_pairs(values, side, np.asarray(table.column("band")), np.repeat(starts + sizes, sizes), threshold, tolerance)
            of = np.searchsorted(starts, a, "right") - 1
            order = np.argsort(of, kind="stable")
            a, b, of = a[order], b[order], of[order]
            for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(of)) + 1) if len(a) else ():
                rows, places = np.unique(np.concatenate([a[part], b[part]]), return_inverse=True)
                yield pa.record_batch({"unit": unit[a[part[:1]]], "ids": pa.array([ids[rows]], pa.list_(pa.int64())),
                                       "pairs": pa.array([places.astype(np.int32).tobytes()], pa.binary())})

    grouped = units.join(nodes, "id").repartition("unit").sortWithinPartitions("unit", "id")
    rest = grouped.select("unit", "id", "band", "side", "signature").mapInArrow(
        pruned, "unit long, ids array<long>, pairs binary").checkpoint()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                found = shingle_sets(part.column("text"), size)
                keys = np.array([set_key(s) for s in found], _U).view(np.int64)
                yield pa.record_batch({"a": keys[:, 0], "b": keys[:, 1], "content": pa.array([s.tobytes() for s in found], pa.binary())})

    wanted = rest.select("unit", F.explode("ids").alias("id")).join(sets.select(F.col("set").alias("id"), "one", "a", "b"), "id")
    texts = wanted.select(F.col("one.id").alias("of"), F.col("one.same").alias("text_hash")).distinct()
    content = source.join(texts, F.col("id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("text_hash")), "left_semi").select("text").mapInArrow(
        as_sets, "a long, b long, content binary").dropDuplicates(["a", "b"])
    to_verify = wanted.join(content, ["a", "b"]).select("unit", "id", "content").unionAll(
        rest.select("unit", F.lit(None).cast("long"), F.col("pairs")))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "unit", rows=500):
            starts = _starts(np.asarray(table.column("unit")))
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                data = table.column("content").slice(start, end - start).to_pylist()
                ids = np.asarray(table.column("id").slice(start + 1, end - start - 1))
                a, b = np.frombuffer(data[0], np.int32).reshape(2, -1)
                own_sets = [np.frombuffer(x, _U) for x in data[1:]]
                lengths = np.array([len(s) for s in own_sets])
                shared = shared_counts(own_sets, a, b)
                near = shared >= threshold * (lengths[a] + lengths[b] - shared) - 1e-9
                a, b = a[near], b[near]
                linked, roots = np.unique(np.concatenate([a, b])), _roots(len(ids), a, b)
                yield pa.record_batch({"id": ids[linked], "links": np.bincount(np.concatenate([a, b]), minlength=len(ids))[linked].astype(np.int64),
                                       "root": ids[roots[linked]]})

    links = to_verify.repartition("unit").sortWithinPartitions("unit", F.col("id").asc_nulls_first()).mapInArrow(
        verified, "id long, links long, root long").checkpoint()
    classes = components(links.where("id != root").select(F.col("id").alias("node"), "root"))
    counted = links.groupBy("id").agg(F.sum("links").alias("links")).join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("set"), "links", F.coalesce("root", "id").alias("root"))
    found = sets.drop("signature", "one").join(counted, "set", "left")
    smallest = found.where("root is not null").groupBy("root").agg(F.min("first").alias("class_id"))
    found = found.join(smallest, "root", "left")
    return members.select("id", *keep, "a", "b").join(found, ["a", "b"]).select(
        F.col("id").alias(key), F.coalesce("class_id", "first").alias("class_id"), "copies",
        F.coalesce("links", F.lit(0)).cast("long").alias("links"), *keep, *([F.coalesce("root", "set").alias("class")] if keep else []))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each class, with all its columns.

    It is the one with the smallest key; null keys come last.  Classes are formed by text
    alone, so unlike texts under one key both stay, and equal texts without a key leave one.
    """
    columns = [*docs.columns, *[F.col(f"`{c}`").isNull() for c in docs.columns]]
    numbered = docs.withColumns({"_row": F.xxhash64(*columns), "_row2": F.xxhash64(F.lit(1), *columns)})
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), "_row", "_row2")).alias("first")
    kept = near_copies(numbered, key=key, keep=("_row", "_row2"), **options).groupBy("class").agg(first).select("first._row", "first._row2")
    # Rows that agree in both hashes are equal in all columns.
    return numbered.join(kept, ["_row", "_row2"], "left_semi").dropDuplicates(["_row", "_row2"]).select(*docs.columns)
