"""Loading decoded exports into staging: keyed merge, keyless append, key checks.

A keyed merge keeps, per source key, the *last* source row in export order
(modification time, path, record number) and replaces every target row of that
key with it; target rows of other keys (NULL keys included) stay.  Merging the
same source again changes nothing.  A keyless table is appended file by file:
each source file lands in its own partition written with dynamic partition
overwrite, so re-applying a file after a restart rewrites that partition instead
of duplicating its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import clean_text, decode_integer, typed
from ..sources import dbf
from .key_filter import split_by_keys
from .landing import LINEAGE, field_values, key_column_expr

SOURCE_ORDER = ("_modified", "_path", "_recno")
LINEAGE_TYPES = (("_modified", "timestamp_ntz"), ("_path", "string"), ("_recno", "bigint"))
SOURCE_FILE = "_source_file"


def with_null_lineage(df: DataFrame) -> DataFrame:
    """``df`` with lineage columns for rows that come from no export file."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in LINEAGE_TYPES})


def latest_per_key(source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last source row per non-NULL key in export order (map-side partial
    aggregation, so a key repeated in many files costs one row per task)."""
    others = [c for c in columns if c != key]
    order = F.struct(*[F.col(c) for c in SOURCE_ORDER])
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), order)
    return (
        source.filter(F.col(key).isNotNull())
        .groupBy(key).agg(winner.alias("_w"))
        .select(*[F.col(key) if c == key else F.col("_w")[c].alias(c) for c in columns])
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` (typed rows with lineage) into ``target`` by ``key``."""
    columns = target.columns
    latest = latest_per_key(source, key, columns)
    kept = target.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*columns))


def replace_keys(target: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """:func:`upsert` for rows that are already written, one for each key.

    They are read several times; of ``target``, only rows that may be replaced are shuffled."""
    touched, untouched = split_by_keys(target, latest, key, latest.count())
    kept = touched.join(latest.select(key), key, "left_anti").unionByName(untouched)
    return kept.unionByName(latest.select(*target.columns))


def source_file_id(path: Column) -> Column:
    """A short stable id of a source file, used as its partition value."""
    return F.substring(F.sha2(path, 256), 1, 16)


def append_files(rows: DataFrame, table_path: str, columns: list[str]) -> None:
    """Append typed rows (with ``_path``) to a keyless table, one partition per
    source file, idempotently (dynamic partition overwrite)."""
    out = rows.select(*columns, source_file_id(F.col("_path")).alias(SOURCE_FILE))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SOURCE_FILE).parquet(table_path))


def key_status(files: DataFrame) -> DataFrame:
    """Per readable file: table name, key column by convention, whether the file
    has the key field, and its descriptor."""
    return header_keys(dbf.headers(files))


def header_keys(hdr: DataFrame) -> DataFrame:
    """:func:`key_status` of parsed headers."""
    key = key_column_expr(F.col("table_name"))
    desc = F.try_element_at(
        F.filter("fields", lambda f: F.upper(f["field_name"]) == F.upper(key)), F.lit(1)
    )
    return hdr.withColumns({"key_column": key, "_key": desc})


def key_values(files: DataFrame) -> DataFrame:
    """Every record of every readable file with its decoded key value.

    Columns: table_name, path, modification_time, recno, deleted, key_column,
    key_present (file has the key field; true without key), key_value (bigint).
    """
    ks = key_status(files)
    recs = dbf.records(ks, extra=["key_column", "_key"])
    text = clean_text(dbf.field_raw(F.col("record"), F.col("_key")))
    staged = recs.select(
        "table_name", "path", "modification_time", "recno", "deleted", "key_column",
        (F.col("key_column").isNull() | F.col("_key").isNotNull()).alias("key_present"),
        F.when(F.col("_key").isNotNull(), text).alias("_kt"),
        F.col("_key.field_type").alias("_ky"),
    )
    value = F.when(F.col("_ky") == "N", decode_integer(F.col("_kt"))).otherwise(
        F.col("_kt").try_cast("bigint"))
    return staged.select(
        "table_name", "path", "modification_time", "recno", "deleted", "key_column", "key_present",
        value.alias("key_value"), F.col("_kt").isNotNull().alias("_key_text"),
    )


def deleted_records(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Deleted records of keyed tables: is their key in ``staged`` (key_column, key_value),
    and does a live record of the same table have it?  The files are decoded once for all tables."""
    keyed = key_values(files).filter(F.col("key_column").isNotNull())
    held = staged.distinct().withColumn("_held", F.lit(True))
    live = keyed.filter(~F.col("deleted")).select("table_name", "key_value").distinct().withColumn("_live", F.lit(True))
    return (keyed.filter("deleted").join(held, ["key_column", "key_value"], "left").join(live, ["table_name", "key_value"], "left")
            .select("table_name", "path", "recno", "key_value", F.coalesce("_held", F.lit(False)).alias("in_staging"),
                    F.coalesce("_live", F.lit(False)).alias("live_elsewhere")))


def key_enforcement(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, rejected): per table the key check, and the rejected live rows.

    A row is accepted when its key decodes non-NULL (every row of a keyless table
    is).  A table whose key field is missing from any file is an error: accepted
    and rejected are NULL and none of its rows load.
    """
    kv = key_values(files).filter(~F.col("deleted"))
    hdr = key_status(files).select("table_name", "key_column", "_key")
    per_file = hdr.groupBy("table_name").agg(
        F.first("key_column").alias("key_column"),
        F.bool_and(F.col("key_column").isNull() | F.col("_key").isNotNull()).alias("key_present"),
    )
    counts = kv.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("key_column").isNull() | F.col("key_value").isNotNull()).alias("ok"),
    )
    summary = per_file.join(counts, "table_name", "left").select(
        "table_name", "key_column", "key_present",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.when(F.col("key_present"), F.coalesce("ok", F.lit(0))).cast("bigint").alias("accepted"),
        F.when(F.col("key_present"), F.coalesce(F.col("rows_read") - F.col("ok"), F.lit(0))).cast("bigint").alias("rejected"),
    )
    rejected = kv.filter(F.col("key_column").isNotNull() & F.col("key_present") & F.col("key_value").isNull()).select(
        "table_name", "path", "recno", "key_column")
    return summary, rejected


def rejected_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected, failed): live records without a key, and tables that cannot load.

    Rejected records carry path, recno, table_name, key_column, the raw record and the
    cleaned text of each named field.  One unreadable file, or one without the key field,
    fails its whole table; failed tables (table_name, reason) reject nothing.
    """
    status = key_status(files)
    known = status.select("path", "key_column", F.col("_key").isNotNull().alias("has_key"))
    fault = F.when(F.col("has_key").isNull(), "unreadable file").when(
        F.col("key_column").isNotNull() & ~F.col("has_key"), F.format_string("key column %s missing", "key_column"))
    failed = dbf.catalog(files).select("path", "table_name").join(known, "path", "left").groupBy("table_name").agg(
        F.max(fault).alias("reason")).filter(F.col("reason").isNotNull())

    key, record = F.col("_key"), F.col("record")
    value = typed(field_values(F.array(key), record)[0]["value"], "bigint")
    named = F.filter("fields", lambda f: f["field_name"].isNotNull())
    rejected = (
        dbf.records(status, extra=["fields", "key_column", "_key"])
        .filter(~F.col("deleted") & key.isNotNull() & value.isNull())
        .join(failed, "table_name", "left_anti")
        .select("path", "recno", "table_name", "key_column", "record",
                F.transform(named, lambda f: clean_text(dbf.field_raw(record, f))).alias("texts"))
    )
    return rejected, failed


def change_stats(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """What merging ``source`` into ``target`` does: one row with rows_read,
    source_keys, inserted, updated, unchanged and target_only."""
    columns = target.columns
    keyed = source.filter(F.col(key).isNotNull())
    rows_read = keyed.agg(F.count(F.lit(1)).alias("rows_read"))
    latest = latest_per_key(source, key, columns)
    tgt = target.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_tn"),
        F.first(F.struct(*[F.col(c) for c in columns])).alias("_trow"),
    )
    src = latest.select(key, F.struct(*[F.col(c) for c in columns]).alias("_srow"))
    j = src.join(tgt, key, "full_outer")
    stats = j.agg(
        F.count_if(F.col("_srow").isNotNull()).alias("source_keys"),
        F.count_if(F.col("_srow").isNotNull() & F.col("_trow").isNull()).alias("inserted"),
        F.count_if(F.col("_srow").isNotNull() & (F.col("_tn") == 1) & F.col("_srow").eqNullSafe(F.col("_trow"))).alias("unchanged"),
        F.count_if(F.col("_srow").isNull()).alias("target_only"),
    )
    return rows_read.crossJoin(stats).select(
        F.col("rows_read").cast("bigint"), F.col("source_keys").cast("bigint"),
        F.col("inserted").cast("bigint"),
        (F.col("source_keys") - F.col("inserted") - F.col("unchanged")).cast("bigint").alias("updated"),
        F.col("unchanged").cast("bigint"), F.col("target_only").cast("bigint"),
    )
