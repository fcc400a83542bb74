"""Memo texts: long texts that dBASE ``M`` fields keep in a ``.FPT`` file beside the table.

A memo file starts with a header of at least 512 bytes; bytes 6-7 are the block size.  A
memo starts at (pointer * block size) with its type (1 is text) and length, 4 bytes each,
then the content.  All numbers are unsigned and big-endian.

Memo files are cut into chunks spread over tasks, and memos are put together from the
chunks they touch, so no row or task ever needs a whole memo file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import decode_integer
from . import dbf

CHUNK = 64 * 1024
FILE_HEADER, MEMO_HEADER = 512, 8
# Characters that memo texts do not keep: all but tab, line breaks and printable ASCII.
_DROPPED = "".join(chr(c) for c in range(256) if c not in (9, 10, 13) and not 32 <= c <= 126)


def _number(data: Column) -> Column:
    return F.conv(F.hex(data), 16, 10).cast("bigint")


def _stem(path: str = "path") -> Column:
    return F.col(path).substr(F.lit(1), F.length(path) - 4)


def _chunks(memo_files: DataFrame) -> DataFrame:
    """Chunks of every memo file; each also holds the first bytes of the next, so that a
    memo's header never spans two."""
    last = F.floor((F.octet_length("content") - 1) / CHUNK)
    return memo_files.filter(F.octet_length("content") > 0).select(
        F.col("path").alias("memo_path"), "content", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("chunk")
    ).select("memo_path", "chunk", F.col("content").substr(
        (F.col("chunk") * CHUNK + 1).cast("int"), F.lit(CHUNK + MEMO_HEADER)).alias("bytes"))


def _texts(memos: DataFrame, chunks: DataFrame) -> DataFrame:
    """The cleaned text of each memo (memo_path, start, n), joined from its chunks."""
    begin, end = F.col("start") + MEMO_HEADER, F.col("start") + MEMO_HEADER + F.col("n")
    parts = memos.filter("n > 0").select("memo_path", begin.alias("begin"), end.alias("end"), "start", F.explode(
        F.sequence(F.floor(begin / CHUNK), F.floor((end - 1) / CHUNK))).alias("chunk"))
    base = F.col("chunk") * CHUNK
    first, stop = F.greatest(F.col("begin") - base, F.lit(0)), F.least(F.col("end") - base, F.lit(CHUNK))
    part = F.decode(F.col("bytes").substr((first + 1).cast("int"), (stop - first).cast("int")), "ISO-8859-1")
    # The one-row explode keeps the optimizer from cutting the text out inside the aggregation,
    # which would then hold, and spill, a whole chunk for each memo.
    texts = parts.join(chunks, ["memo_path", "chunk"]).select(
        "memo_path", "start", "chunk", F.explode(F.array(F.translate(part, _DROPPED, ""))).alias("text"))
    pieces = F.array_sort(F.collect_list(F.struct("chunk", "text")))
    return texts.groupBy("memo_path", "start").agg(
        F.nullif(F.trim(F.array_join(pieces["text"], "")), F.lit("")).alias("memo"))


def memo_texts(files: DataFrame) -> DataFrame:
    """Every filled memo field of every live record with the text that it points to.

    Columns: path, recno, field_name, pointer, found, memo.  ``found`` is false where the
    memo file is missing or the pointer leads into its header, past its end, to a picture
    or to a memo that is cut off; ``memo`` is then NULL, as it is for an empty text.
    """
    memo_files = files.filter(F.lower("path").endswith(".fpt"))
    beside = memo_files.select(_stem().alias("stem"), F.struct(
        F.col("path").alias("memo_path"), _number(F.col("content").substr(7, 2)).alias("block"),
        F.octet_length("content").alias("size")).alias("file")).groupBy("stem").agg(F.min("file").alias("file"))
    pointers = dbf.cleaned_fields(files).filter((F.col("field_type") == "M") & F.col("text").isNotNull()).select(
        "path", "recno", "field_name", decode_integer(F.col("text")).alias("pointer"), _stem().alias("stem"))
    placed = pointers.join(beside, "stem", "left").select(
        "path", "recno", "field_name", "pointer", "file.memo_path", "file.size",
        F.try_multiply("pointer", "file.block").alias("start"))

    chunks = _chunks(memo_files)
    head = F.col("bytes").substr((F.col("start") % CHUNK + 1).cast("int"), F.lit(MEMO_HEADER))
    memos = (
        placed.filter((F.col("start") >= FILE_HEADER) & (F.col("start") + MEMO_HEADER <= F.col("size")))
        .select("memo_path", "start", "size", F.floor(F.col("start") / CHUNK).alias("chunk")).distinct()
        .join(chunks, ["memo_path", "chunk"])
        .select("memo_path", "start", "size", _number(head.substr(1, 4)).alias("type"), _number(head.substr(5, 4)).alias("n"))
        .filter((F.col("type") == 1) & (F.col("start") + MEMO_HEADER + F.col("n") <= F.col("size")))
        .select("memo_path", "start", "n")
    )
    found = memos.join(_texts(memos, chunks), ["memo_path", "start"], "left").select(
        "memo_path", "start", "memo", F.lit(True).alias("found"))
    return placed.join(found, ["memo_path", "start"], "left").select(
        "path", "recno", "field_name", "pointer", F.coalesce("found", F.lit(False)).alias("found"), "memo")
