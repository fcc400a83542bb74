"""dBASE / FoxPro tables in a landing area, read with Spark.

The landing area is a DataFrame of files with the columns a binary file listing
gives: ``path``, ``modification_time``, ``length`` and ``content`` (the whole file).
:func:`read_landing` builds it from a folder; a saved listing table works the same.

A ``.dbf`` file is a header followed by fixed-width records::

    header 4-7    declared record count (may be stale)
    header 8-9    header length H = offset of the first record
    header 10-11  record length R, deletion flag included
    from 32       32-byte field descriptors up to a block starting with 0x0D
      0-10 name (NUL-terminated), 11 type letter, 16 width, 17 decimals
    record i      bytes H + i*R .. H + (i+1)*R - 1; byte 0 '*' marks it deleted

All framing is done with built-in binary functions: header fields are read once per
file, descriptors become an array of structs, and records come from exploding the
record numbers, so decoding runs JVM-side in as many tasks as the input has splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import clean_text

DESCRIPTOR_SIZE = 32
HEADER_MIN = 32
DELETED_FLAG = b"*"


def read_landing(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List every file below ``folder`` as (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def _byte(content: Column, pos: Column | int) -> Column:
    """Unsigned value of the byte at 1-based ``pos``."""
    pos = F.lit(pos) if isinstance(pos, int) else pos
    return F.conv(F.hex(content.substr(pos, F.lit(1))), 16, 10).cast("int")


def _u16(content: Column, offset: int) -> Column:
    return _byte(content, offset + 1) + _byte(content, offset + 2) * 256


def _u32(content: Column, offset: int) -> Column:
    b = [_byte(content, offset + 1 + i).cast("bigint") for i in range(4)]
    return b[0] + b[1] * 256 + b[2] * 65536 + b[3] * 16777216


def table_name_of(file_name: Column) -> Column:
    """Table name of a file: its name without the 4-character suffix, lower-cased."""
    return F.lower(file_name.substr(F.lit(1), F.length(file_name) - 4))


def catalog(files: DataFrame) -> DataFrame:
    """Files whose name ends in ``.dbf`` in any letter case, with folder and table name.

    Columns: path, folder, file_name, table_name, modification_time, length.
    """
    file_name = F.substring_index("path", "/", -1)
    return (
        files.select("path", "modification_time", "length")
        .filter(F.lower(F.col("path")).endswith(".dbf"))
        .select(
            "path",
            F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)").alias(
                "folder"
            ),
            file_name.alias("file_name"),
            table_name_of(file_name).alias("table_name"),
            F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
            "length",
        )
    )


def _descriptors(content: Column, header_len: Column, length: Column) -> Column:
    """Array of field descriptors, each a struct with ordinal, name, type, width,
    decimals and rec_offset (0-based byte offset inside a record)."""
    limit = F.least(header_len, length)
    n_max = F.greatest(F.floor((limit - HEADER_MIN) / DESCRIPTOR_SIZE).cast("int"), F.lit(0))
    slots = F.when(n_max > 0, F.sequence(F.lit(0), n_max - 1)).otherwise(
        F.array().cast("array<int>")
    )
    firsts = F.transform(slots, lambda i: _byte(content, i * DESCRIPTOR_SIZE + HEADER_MIN + 1))
    term = F.array_position(firsts, 13).cast("int")
    n = F.when(term > 0, term - 1).otherwise(F.size(slots))
    idx = F.slice(slots, 1, n)
    widths = F.transform(idx, lambda i: _byte(content, i * DESCRIPTOR_SIZE + HEADER_MIN + 17))

    def one(i: Column) -> Column:
        base = i * DESCRIPTOR_SIZE + HEADER_MIN
        raw_name = F.decode(content.substr(base + 1, F.lit(11)), "ISO-8859-1")
        name = F.nullif(F.trim(F.substring_index(raw_name, "\u0000", 1)), F.lit(""))
        earlier = F.slice(widths, 1, i)
        return F.struct(
            (i + 1).alias("ordinal"),
            name.alias("field_name"),
            F.upper(F.decode(content.substr(base + 12, F.lit(1)), "ISO-8859-1")).alias("field_type"),
            _byte(content, base + 17).alias("width"),
            _byte(content, base + 18).alias("decimals"),
            (F.aggregate(earlier, F.lit(0), lambda acc, w: acc + w) + 1).alias("rec_offset"),
        )

    return F.transform(idx, one)


def headers(files: DataFrame, keep_content: bool = True) -> DataFrame:
    """Readable dBASE files (at least 32 bytes) with their parsed header.

    Columns: path, table_name, modification_time, length, header_len, record_len,
    declared_count, full_records, fields (array of descriptor structs) and, when
    ``keep_content``, content.
    """
    file_name = F.substring_index("path", "/", -1)
    joined = files.filter(
        F.lower(F.col("path")).endswith(".dbf") & (F.col("length") >= HEADER_MIN)
    ).select(
        "path",
        table_name_of(file_name).alias("table_name"),
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )
    c = F.col("content")
    h = _u16(c, 8)
    r = _u16(c, 10)
    out = joined.select(
        "path",
        "table_name",
        "modification_time",
        "length",
        h.alias("header_len"),
        r.alias("record_len"),
        _u32(c, 4).alias("declared_count"),
        "content",
    )
    full = F.when(
        (F.col("record_len") > 0) & (F.col("length") >= F.col("header_len")),
        F.floor((F.col("length") - F.col("header_len")) / F.col("record_len")),
    ).otherwise(F.lit(0)).cast("bigint")
    # Descriptors are parsed from the header bytes alone.  The header is cut out
    # below a one-row explode, which the optimizer cannot fold into the array
    # functions above it, so their per-byte reads never copy the whole file.
    head = c.substr(F.lit(1), F.least(F.col("header_len"), F.col("length")).cast("int"))
    out = out.select(*out.columns, full.alias("full_records"), F.explode(F.array(head)).alias("_head"))
    out = out.withColumn("fields", _descriptors(F.col("_head"), F.col("header_len"), F.col("length")))
    cols = [
        "path", "table_name", "modification_time", "length", "header_len", "record_len",
        "declared_count", "full_records", "fields",
    ]
    return out.select(*(cols + (["content"] if keep_content else [])))


def schema(files: DataFrame) -> DataFrame:
    """One row per field descriptor of every readable file (nameless ones included)."""
    return headers(files).select("path", F.inline("fields")).select(
        "path", "ordinal", "field_name", "field_type", "width", "decimals", "rec_offset"
    )


def record_count(files: DataFrame) -> DataFrame:
    """Declared record count of every readable file, straight from its header."""
    return headers(files).select("path", "table_name", "declared_count")


# Records are cut out in two steps: each file into chunks of about this many
# bytes, then each chunk into records.  Chunks are hash-partitioned on (path,
# chunk) so that a large file is decoded by many tasks, and no row past the
# first step carries more than one chunk.  Each chunk is then cut into groups
# of GROUP_RECORDS records by an array function that reads the chunk once per
# group, so that work grows with the square of the chunk size; 64 KiB keeps it
# small while a file still yields few chunk rows.
CHUNK_BYTES = 64 * 1024
GROUP_RECORDS = 32


def _range(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(
        F.array().cast("array<bigint>")
    )


def chunks(hdr: DataFrame, extra: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Split parsed files into chunks of whole records.

    Columns: path, table_name, modification_time, record_len, first (record
    number of the chunk's first record), n (records in the chunk), bytes, plus
    ``extra``.  With ``spread`` the chunks are hash-partitioned on (path, first).
    """
    extra = extra or []
    full, h, r = F.col("full_records"), F.col("header_len").cast("bigint"), F.col("record_len").cast("bigint")
    per_chunk = F.greatest(F.lit(1).cast("bigint"), F.floor(F.lit(CHUNK_BYTES) / F.greatest(r, F.lit(1))).cast("bigint"))
    exploded = hdr.select(
        "path", "table_name", "modification_time", "record_len", "header_len", "full_records", "content", *extra,
        per_chunk.alias("_k"),
        F.explode(_range(F.floor((full + per_chunk - 1) / per_chunk).cast("bigint"))).alias("_c"),
    )
    first = F.col("_c") * F.col("_k")
    n = F.least(F.col("_k"), F.col("full_records") - first)
    start = (F.col("header_len") + first * F.col("record_len") + 1).cast("int")
    out = exploded.select(
        "path", "table_name", "modification_time", "record_len", *extra,
        first.alias("first"), n.alias("n"),
        F.col("content").substr(start, (n * F.col("record_len")).cast("int")).alias("bytes"),
    )
    if spread:
        # An explicit partition count keeps decoding spread over the cluster's
        # cores; chunks are CPU-heavy to decode, so they are not coalesced.
        spark = hdr.sparkSession
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        out = out.repartition(n, "path", "first")
    return out


def records(hdr: DataFrame, extra: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Explode parsed files (from :func:`headers`) into their full records.

    Columns: path, table_name, modification_time, recno, deleted, record, plus the
    ``extra`` header columns asked for.  Only records lying wholly inside the file
    are produced; a shorter tail (end marker, cut-off record) is dropped.
    """
    extra = extra or []
    parts = chunks(hdr, extra, spread)
    # Each chunk is cut into groups of GROUP_RECORDS records by an array
    # function, then each group into records by an exploded index.  Exploded
    # rows so carry at most one small group, never the whole chunk, and the
    # per-element array function runs only once per group.
    r = F.col("record_len")
    groups = F.transform(
        _range(F.floor((F.col("n") + GROUP_RECORDS - 1) / GROUP_RECORDS).cast("bigint")),
        lambda g: F.struct(
            (g * GROUP_RECORDS).alias("g0"),
            F.least(F.lit(GROUP_RECORDS).cast("bigint"), F.col("n") - g * GROUP_RECORDS).alias("gn"),
            F.col("bytes").substr((g * GROUP_RECORDS * r + 1).cast("int"),
                                  (F.lit(GROUP_RECORDS) * r).cast("int")).alias("gb"),
        ),
    )
    grouped = parts.select(
        "path", "table_name", "modification_time", "record_len", "first", *extra, F.inline(groups),
    )
    recs = grouped.select(
        "path", "table_name", "modification_time", "record_len", "first", "g0", "gb", *extra,
        F.explode(_range(F.col("gn"))).alias("_i"),
    )
    record = F.col("gb").substr((F.col("_i") * r + 1).cast("int"), r)
    return recs.select(
        "path", "table_name", "modification_time",
        (F.col("first") + F.col("g0") + F.col("_i")).alias("recno"),
        (record.substr(F.lit(1), F.lit(1)) == F.lit(DELETED_FLAG)).alias("deleted"),
        record.alias("record"),
        *extra,
    )


def scan(files: DataFrame) -> DataFrame:
    """Every full record of every readable file with its deletion flag."""
    return records(headers(files)).select("path", "table_name", "recno", "deleted", "record")


def live_rows(files: DataFrame) -> DataFrame:
    """Only live records (flag byte other than '*'); recno keeps gaps of deleted ones."""
    return (
        records(headers(files))
        .filter(~F.col("deleted"))
        .select("path", "table_name", "recno", "record")
    )


def field_raw(record: Column, field: Column) -> Column:
    """Raw bytes of one field (a descriptor struct) inside a record."""
    return record.substr(field["rec_offset"] + 1, field["width"])


def cleaned_fields(files: DataFrame) -> DataFrame:
    """One row per named field of every live record: raw bytes and cleaned text."""
    live = records(headers(files), extra=["fields"]).filter(~F.col("deleted"))
    per_field = live.select(
        "path", "recno", "record", F.explode("fields").alias("f")
    ).filter(F.col("f.field_name").isNotNull())
    raw = field_raw(F.col("record"), F.col("f"))
    return per_field.select(
        "path",
        "recno",
        F.col("f.field_name").alias("field_name"),
        F.col("f.field_type").alias("field_type"),
        F.col("f.width").alias("width"),
        F.col("f.decimals").alias("decimals"),
        raw.alias("raw"),
        clean_text(raw).alias("text"),
    )


def reconciliation(files: DataFrame) -> DataFrame:
    """Declared versus real record counts and the unread tail of every catalogued file."""
    cat = catalog(files)
    hdr = headers(files, keep_content=True)
    counts = (
        records(hdr)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("full_records"),
            F.count_if("deleted").alias("deleted_records"),
            F.count_if(~F.col("deleted")).alias("live_records"),
        )
    )
    info = hdr.select("path", "header_len", "record_len", "declared_count", "full_records")
    tail = F.when(
        F.col("header_len") <= F.col("length"),
        F.col("length") - F.col("header_len") - F.col("full_records") * F.col("record_len"),
    )
    joined = (
        cat.join(info, "path", "left")
        .join(counts.withColumnsRenamed({"full_records": "n_full"}), "path", "left")
    )
    readable = F.col("header_len").isNotNull()
    return joined.select(
        "path",
        "table_name",
        readable.alias("readable"),
        F.col("declared_count").cast("bigint").alias("declared_count"),
        F.when(readable, F.coalesce("n_full", F.lit(0))).cast("bigint").alias("full_records"),
        F.when(readable, F.coalesce("deleted_records", F.lit(0))).cast("bigint").alias("deleted_records"),
        F.when(readable, F.coalesce("live_records", F.lit(0))).cast("bigint").alias("live_records"),
        F.when(readable, tail).cast("bigint").alias("tail_bytes"),
        F.when(readable, F.col("declared_count") == F.col("full_records")).alias("count_matches"),
    )
