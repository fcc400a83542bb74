"""Document fingerprints from chains of content words after common words.

Common words such as articles mark spots in running text.  A spot's signature is the
common word with the two content words that follow it; a document's fingerprint is the
set of its signatures.  Layout, numbers and word order far away do not matter.  Two
fingerprints are compared by Jaccard similarity, after a look at their sizes alone has
ruled out sets that cannot reach the asked similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cmp_to_key
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.key_filter import split_by_keys
from ..session import checkpoint_root
from .jaccard_join import BLOCK, _groups, _roots, _starts, components, shared_counts
from .stored import stored_steps
from .word_arrays import mix, pieces, split_words

# Common function words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from has he in is it of on or that the this to was with
das dem den der des die ein eine ist mit sich und von zu auf für im nicht
au dans de des du en est et la le les par pas pour que qui sur un une
al con del el los las no por se su y""".split()
CHAIN = 2
MOST_BROADCAST_CLASSES = 1_000_000  # rows of 48 bytes
TABLE_BITS = 22  # the table of how common signatures are has 2 ** TABLE_BITS places
_ANCHOR_HASHES = np.unique(split_words(pa.array(ANCHORS)).hashes())


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct 32-bit signatures of each text.

    The beginning of a text and, for languages without a listed word, one word in sixteen
    (chosen by its hash) are spots too.  Chains end with the text and may be shorter there.
    Texts without words, and null, have no signature.
    """
    found = split_words(texts)
    hashes, bounds = found.hashes(), found.bounds
    common = np.isin(hashes, _ANCHOR_HASHES)
    spot = common | (hashes >> np.uint64(60) == 0)
    content = np.append(np.where(common, 0, hashes)[~common], np.zeros(CHAIN, np.uint64))
    rank = np.concatenate([[0], np.cumsum(~common)])  # content words before each word
    at = np.flatnonzero(spot)
    text_of = np.searchsorted(bounds, at, "right") - 1
    full = np.flatnonzero(np.diff(bounds))
    first, text_of = rank[np.append(at + 1, bounds[full])], np.append(text_of, full)
    signature = np.append(hashes[at], np.zeros(len(full), np.uint64))
    for k in range(CHAIN):
        inside = first + k < rank[bounds[text_of + 1]]
        signature = mix(signature * np.uint64(31) + np.where(inside, content[np.minimum(first + k, len(content) - 1)], np.uint64(k + 1)))
    pair = np.unique(text_of.astype(np.uint64) << np.uint64(32) | signature >> np.uint64(32))
    ends = np.searchsorted(pair >> np.uint64(32), np.arange(len(texts) + 1))
    short = pair.astype(np.uint32)
    return [short[ends[i] : ends[i + 1]] for i in range(len(texts))]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 where it cannot or does not reach ``least``.

    Two empty sets are alike.
    """
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    value = both / (len(a) + len(b) - both)
    return value if value >= least else 0.0


def sketch(signatures: np.ndarray) -> bytes:
    """Bits that tell how much two signature sets differ at least, in a tenth of their size.

    Each signature flips one of two to four times as many bits.
    """
    bits = max(64, 1 << (2 * len(signatures) - 1).bit_length())
    return np.packbits(np.bincount(signatures & np.uint32(bits - 1), minlength=bits) & 1).tobytes()


def least_differences(sketches: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair, a number of signatures that are surely in one of both sets only.

    Long sketches are folded to the shortest one's length.
    """
    width = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, width)) for x in sketches])
    step = max(1, (1 << 24) // width)
    return np.concatenate([np.zeros(0, np.int64), *(np.bitwise_count(bits[a[i : i + step]] ^ bits[b[i : i + step]]).sum(1, dtype=np.int64)
                                                    for i in range(0, len(a), step))])


def _written(signatures: np.ndarray) -> str:
    return signatures.astype(">u4").tobytes().hex()


def with_next_row(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Deal texts out so that every row's successor by ``key`` is in the same partition.

    Ranges of keys form groups; a group ends with a copy of the first row of the next one,
    flagged ``guest``.  The last row's successor is the first.  Rows are sorted by ``group``,
    guest, key and ``start``, the beginning of the text; null keys come first.  Texts travel
    compressed, as ``packed``, with their ``size`` in bytes.
    """
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    low, cuts = rows.agg(F.min(F.coalesce(key, F.lit(-(2**63)))), F.percentile_approx(key, shares, 100_000)).first()
    cuts = sorted({*(cuts or [])} - {low})
    value = F.coalesce(F.col(key), F.lit(-(2**63)))
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    group = F.size(F.filter(bounds, lambda c: c <= value))
    own = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    before = F.when(value == low, F.struct(F.lit(len(cuts)).alias("group"), F.lit(True).alias("guest"))).when(
        value.isin(cuts or [None]), F.struct((group - 1).alias("group"), F.lit(True).alias("guest")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for part in (p for batch in batches for p in pieces(batch)):
            texts = part.column("text").cast(pa.large_binary())
            yield pa.record_batch({c: part.column(c) for c in (key, "group", "guest", "start")} | {
                "size": pa.array([len(t.as_buffer()) for t in texts], pa.int64()),
                "packed": pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary())})

    return (
        rows.select(key, "text", F.substring("text", 1, 32).alias("start"), F.explode(F.array_compact(F.array(own, before))).alias("_at"))
        .select(key, "text", "start", "_at.*")
        .mapInArrow(packed, f"`{key}` long, group int, guest boolean, start string, size long, packed binary")
        .repartition(partitions, "group").sortWithinPartitions("group", "guest", F.col(key).asc_nulls_first(), "start")
    )


def _unpacked(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int | None, str, bool]]:
    """Key, text and guest of the rows of ``with_next_row``; rows that agree in key and start are put in the order of their texts."""
    codec = pa.Codec("zstd")

    def text(row: tuple) -> bytes:
        return codec.decompress(row[4], row[3], asbytes=True) if row[3] else b""

    def compare(a: tuple, b: tuple) -> int:
        # Only two texts are unpacked at a time, as many rows may share a key.
        x, y = (b"", b"") if a[4] == b[4] else (text(a), text(b))
        return (x > y) - (x < y)

    columns = (key, "guest", "start", "size", "packed")
    rows = (row for batch in batches for part in pieces(batch, "packed") for row in zip(*(part.column(c).to_pylist() for c in columns)))
    for _, tied in groupby(rows, lambda row: row[:3]):
        for row in sorted(tied, key=cmp_to_key(compare)):
            yield row[0], text(row).decode(), row[1]


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          partitions: int | None = None) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, with their likeness.

    The edited copy has its last quarter replaced by as many characters from the beginning
    of the next document by ``key``.  Returns ``key``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal signatures), near_edited and near_next.  A null text is
    empty.  Repeated keys are ordered by text.  The table may be empty.
    """
    import hashlib

    n = partitions or max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = docs.select(F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows but the last, which is only looked at."""
        keys, texts, guests = zip(*rows)
        edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:])]
        sets = signature_sets(pa.array(texts, pa.large_string()))
        changed = signature_sets(pa.array(edited, pa.large_string()))
        kept = [i for i in range(len(edited)) if not guests[i]]
        return pa.record_batch({
            key: pa.array([keys[i] for i in kept], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in kept], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in kept], pa.string()),
            "fingerprint": pa.array([_written(sets[i]) for i in kept], pa.string()),
            "edited_fingerprint": pa.array([_written(changed[i]) for i in kept], pa.string()),
            "near_edited": pa.array([likeness(sets[i], changed[i]) for i in kept], pa.float64()),
            "near_next": pa.array([likeness(sets[i], sets[i + 1]) for i in kept], pa.float64())})

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in _unpacked(batches, key):
            held.append(row)
            size += len(row[1])
            if size > 1_000_000 and len(held) > 1:
                yield finished(held)
                held, size = held[-1:], len(held[-1][1])
        if len(held) > 1:
            yield finished(held)

    return with_next_row(source, key, n).mapInArrow(
        fingerprinted, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def _commonness(sets: DataFrame) -> np.ndarray:
    """How often signatures occur in all sets, on a scale of 0 to 255, by their leading bits.

    Every task counts its own sets in a table of fixed size; the tables are added by slices.
    """
    slices = 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("content").to_pylist()), ">u4")
            total += np.bincount(own >> (32 - TABLE_BITS), minlength=len(total))
        parts = np.minimum(total, 255).astype(np.uint8).reshape(slices, -1)
        yield pa.record_batch({"slice": pa.array(range(slices), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[at] = totals.get(at, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        levels = [np.minimum(8 * np.log2(t + 1.0), 255).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()), "counts": pa.array(levels, pa.binary())})

    schema = "slice int, counts binary"
    rows = sets.select("content").mapInArrow(counted, schema).repartition("slice").mapInArrow(added, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows)) or bytes(1 << TABLE_BITS), np.uint8)


def near_fingerprints(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All fingerprints that several documents share or that are near another one.

    Returns fingerprint, class_id (the smallest key linked with it, directly or through others),
    copies (documents with this fingerprint) and links (other fingerprints with a Jaccard
    similarity of at least ``threshold``).  The search is exact: in any order that all sets
    share, two near sets have one of their first few signatures in common.  The order goes from
    rare to common, as a table of fixed size tells, so few sets meet.  Sets are grouped by such
    a signature and by length; each length class also meets the next smaller one.  Sketches rule
    out most pairs that meet, so that few sets travel to be compared.
    """
    checkpoint_root(docs.sparkSession)
    with stored_steps(docs.sparkSession, "near-fingerprints") as store:
        return store(_near_fingerprints(docs, threshold, key, text, store))


def _near_fingerprints(docs: DataFrame, threshold: float, key: str, text: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    lengths = [1]
    while lengths[-1] < 1 << 31:
        lengths.append(int(lengths[-1] / threshold) + 1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                found = [x.astype(">u4").tobytes() for x in signature_sets(part.column("text"))]
                yield pa.record_batch({"key": part.column("key"), "content": pa.array(found, pa.binary())})

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x, ">u4").astype(np.int64) for x in batch.column("content").to_pylist()]
            sizes = np.array([len(x) for x in own], np.int64)
            few = sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1
            first = [x[np.argsort(common.value[x >> (32 - TABLE_BITS)], kind="stable")[:n]] for x, n in zip(own, few) if len(x)]
            few = np.where(sizes > 0, few, 0)
            yield pa.record_batch({"id": np.repeat(np.asarray(batch.column("id")), few),
                                   "own": np.repeat(np.searchsorted(lengths, sizes, "right"), few),
                                   "signature": np.concatenate([np.zeros(0, np.int64), *first])})

    sets = store(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        signed, "key long, content binary").groupBy("content").agg(F.min("key").alias("first"), F.count("*").alias("copies")).withColumn(
        "id", F.monotonically_increasing_id()))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(sets))
    # Dealt out by signature once; all counts below are made where the rows then lie.
    places = sets.select("id", "content").mapInArrow(listed, "id long, own long, signature long").repartition("signature")
    repeated = places.withColumn("holders", F.count("*").over(Window.partitionBy("signature"))).where("holders > 1")
    alike = Window.partitionBy("signature", "length")
    grouped = repeated.select("id", "signature", "own", F.explode(F.array("own", F.col("own") + 1)).alias("length")).withColumns({
        "n": F.count("*").over(alike), "x": F.bit_xor(F.xxhash64("id")).over(alike), "y": F.bit_xor(F.xxhash64(F.lit(1), "id")).over(alike),
        "longest": F.max("own").over(alike)}).where("n > 1 and longest = length")
    # Of signatures with the same holders one is enough.
    members = store(grouped.select("id", "n", F.xxhash64("length", "n", "x", "y").alias("group")).distinct())
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    units = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "id", "group", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"))
    groups_of = members.groupBy("id").agg(F.collect_list("group").alias("groups"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x, ">u4") for x in batch.column("content").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "size": pa.array([len(x) for x in own], pa.int64()),
                                   "sketch": pa.array([sketch(x) for x in own], pa.binary())})

    def by_unit(table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray, np.ndarray]]:
        """The first row and the rows of each unit, and its pairs that sizes and other groups leave to it."""
        starts = _starts(np.asarray(table.column("unit")))
        for start, end in zip(starts, np.append(starts[1:], len(table))):
            part = table.slice(start, end - start)
            side, sizes, group = np.asarray(part.column("side")), np.asarray(part.column("size")), part.column("group")[0].as_py()
            a, b = np.triu_indices(len(part), 1)
            kept = ((side[a] != side[b]) | (side[a] < 0)) & (np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b]) - 1e-9)
            a, b = a[kept], b[kept]
            # A pair counts in the first group that it shares.
            earlier = [np.array([g for g in x if g < group], np.int64) for x in part.column("groups").to_pylist()]
            if len(a) and any(map(len, earlier)):
                new = shared_counts(earlier, a, b) == 0
                a, b = a[new], b[new]
            if len(a):
                yield start, part, a, b

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "unit", rows=1000):
            found = [np.zeros(0, np.int64)]
            for start, part, a, b in by_unit(table):
                sizes = np.asarray(part.column("size"))
                most = (sizes[a] + sizes[b]) * (1 - threshold) / (1 + threshold) + 1e-6
                near = least_differences(part.column("sketch").to_pylist(), a, b) <= most
                found.append(start + np.unique(np.concatenate([a[near], b[near]])))
            yield from table.drop_columns(["sketch"]).take(pa.array(np.concatenate(found))).to_batches()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "unit", rows=1000):
            for _, part, a, b in by_unit(table):
                ids, sizes = np.asarray(part.column("id")), np.asarray(part.column("size"))
                both = shared_counts([np.frombuffer(x, ">u4") for x in part.column("content").to_pylist()], a, b).astype(np.int64)
                near = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
                ends = np.concatenate([a[near], b[near]])
                linked, roots = np.unique(ends), _roots(len(ids), a[near], b[near])
                yield pa.record_batch({"id": ids[linked], "links": np.bincount(ends, minlength=len(ids))[linked].astype(np.int64),
                                       "root": ids[roots[linked]]})

    def contents(of: DataFrame) -> DataFrame:
        """The sets of the ids in a stored table, and a few more; the rest are not shuffled."""
        return split_by_keys(sets.select("id", "content"), of.select("id"), "id", of.count())[0]

    def dealt(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select("unit", "id", "side", "group", "groups", "size", *more).repartition("unit").sortWithinPartitions("unit", "id")

    sketches = sets.select("id", "content").mapInArrow(sketched, "id long, size long, sketch binary")
    rest = store(dealt(units.join(groups_of.join(sketches, "id"), "id"), "sketch").mapInArrow(
        screened, "unit long, id long, side int, group long, groups array<long>, size long"))
    links = store(dealt(rest.join(contents(rest), "id"), "content").mapInArrow(compared, "id long, links long, root long"))
    classes = components(links.where("id != root").select(F.col("id").alias("node"), "root"))
    found = store(sets.select("id", "first", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        classes, F.col("id") == F.col("node"), "left").where("copies > 1 or links > 0").select(
        "id", "first", "copies", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("root", "id").alias("root")))
    smallest = found.groupBy("root").agg(F.min("first").alias("class_id"))
    return contents(found).join(found.join(smallest, "root"), "id").select(
        F.lower(F.hex("content")).alias("fingerprint"), "class_id", "copies", "links")


def with_classes(rows: DataFrame, near: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add class_id, copies and links from ``near_fingerprints`` to rows with a ``fingerprint``.

    Fingerprints are long, so they meet by two hashes; while their number allows, the classes go
    to the rows and not the other way round.
    """
    hashes = {"_h": F.xxhash64("fingerprint"), "_h2": F.xxhash64(F.lit(1), "fingerprint")}
    known = near.withColumns(hashes).drop("fingerprint")
    known = F.broadcast(known) if near.count() <= MOST_BROADCAST_CLASSES else known
    found = rows.withColumns(hashes).join(known, ["_h", "_h2"], "left")
    return found.withColumns({"class_id": F.coalesce("class_id", key), "copies": F.coalesce("copies", F.lit(1)).cast("long"),
                              "links": F.coalesce("links", F.lit(0)).cast("long")}).drop("_h", "_h2")
