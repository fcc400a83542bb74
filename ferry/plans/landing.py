"""Jobs over the landing area: catalog, headers, records, decoding and typed tables.

Each job takes a session and a data folder holding the ``landing_files`` table and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import decode as D
from ..operators import landing as L
from ..operators.running_profile import ProfileStore, profile_by_day
from ..session import run_folder
from ..sources import dbf
from ..sources.memo import memo_texts
from ..sources.tables import all_exports, landing_files, read_table


def dbf_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """dBASE tables in the landing area: path, folder, file name, table name, size, time."""
    return dbf.catalog(landing_files(spark, data_dir))


def dbf_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field descriptor of every readable dBASE file."""
    return dbf.schema(landing_files(spark, data_dir))


def dbf_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record count of each readable file, from its header only."""
    return dbf.record_count(landing_files(spark, data_dir)).withColumn(
        "declared_count", F.col("declared_count").cast("bigint")
    )


def dbf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full record of every readable file, deletion flag and raw bytes kept."""
    return dbf.scan(landing_files(spark, data_dir))


def dbf_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live records only (not flagged '*'), before any field is decoded."""
    return dbf.live_rows(landing_files(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus full, deleted and live record counts, and the unread tail."""
    return dbf.reconciliation(landing_files(spark, data_dir))


def map_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging SQL type and Spark type of every named field, from headers alone."""
    fields = dbf.schema(landing_files(spark, data_dir)).filter(F.col("field_name").isNotNull())
    return fields.select(
        "path",
        "field_name",
        "field_type",
        D.sql_type(F.col("field_type"), F.col("width"), F.col("decimals")).alias("sql_type"),
        D.spark_type(F.col("field_type"), F.col("width"), F.col("decimals")).alias("spark_type"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each table's field layout varies across its export files."""
    files = landing_files(spark, data_dir)
    hdr = dbf.headers(files, keep_content=False)
    per_field = hdr.select("path", "table_name", "modification_time", F.inline("fields")).filter(
        F.col("field_name").isNotNull()
    )
    totals = hdr.groupBy("table_name").agg(F.count_distinct("path").alias("total_files"))
    drift = per_field.groupBy(
        "table_name",
        F.upper("field_name").alias("field_name"),
        "field_type",
        "width",
        "decimals",
    ).agg(
        F.count_distinct("path").alias("files"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"),
    )
    return drift.join(totals, "table_name").select(
        "table_name", "field_name", "field_type", "width", "decimals", "files",
        "first_seen", "last_seen", "total_files",
        (F.col("files") == F.col("total_files")).alias("stable"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every named field of every live record."""
    return dbf.cleaned_fields(landing_files(spark, data_dir)).select(
        "path", "recno", "field_name", "field_type", "raw", "text"
    )


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbf.cleaned_fields(landing_files(spark, data_dir))


def decode_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields without decimals decoded to 64-bit integers."""
    f = _typed(spark, data_dir).filter((F.col("field_type") == "N") & (F.col("decimals") == 0))
    return f.select("path", "recno", "field_name", "text", D.decode_integer(F.col("text")).alias("value"))


def decode_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields with decimals decoded exactly at their declared scale."""
    f = _typed(spark, data_dir).filter((F.col("field_type") == "N") & (F.col("decimals") > 0))
    value = D.decode_decimal(F.col("text"), F.col("width"), F.col("decimals"))
    return f.select("path", "recno", "field_name", "text", value.alias("value"))


def decode_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date fields decoded; malformed or impossible dates become NULL."""
    f = _typed(spark, data_dir).filter(F.col("field_type") == "D")
    return f.select("path", "recno", "field_name", "text", D.decode_date(F.col("text")).alias("value"))


def decode_logical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical fields decoded to true, false or NULL."""
    f = _typed(spark, data_dir).filter(F.col("field_type") == "L")
    return f.select("path", "recno", "field_name", "text", D.decode_logical(F.col("text")).alias("value"))


def decode_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memo pointers and unknown field types kept as cleaned text."""
    f = _typed(spark, data_dir).filter(~F.col("field_type").isin("C", "N", "D", "L"))
    return f.select("path", "recno", "field_name", "field_type", F.col("text").alias("value"))


def landing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer export rows with file lineage."""
    return L.landing_table(landing_files(spark, data_dir), L.CUSTOMERS)


def landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order export rows with file lineage."""
    return L.landing_table(landing_files(spark, data_dir), L.ORDERS)


def landing_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee export rows with file lineage."""
    return L.landing_table(landing_files(spark, data_dir), L.EMPLOYEES)


def landing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product export rows with file lineage."""
    return L.landing_table(landing_files(spark, data_dir), L.PRODUCTS)


def landing_stockmov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stock-movement export rows (no key) with file lineage."""
    return L.landing_table(landing_files(spark, data_dir), L.STOCKMOV)


def census(files: DataFrame, preview_rows: int = 5) -> DataFrame:
    """Per table: readable files, live records and the first records as JSON objects.

    The first records are picked by a per-table row number in source order
    (modification time, path, record number); Spark limits each partition to
    ``preview_rows`` per table before the shuffle, and only those are decoded.
    """
    hdr = dbf.headers(files)
    file_counts = hdr.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"))
    live = dbf.records(hdr, extra=["fields"]).filter(~F.col("deleted"))
    counts = live.groupBy("table_name").agg(F.count(F.lit(1)).alias("live_rows"))
    order = Window.partitionBy("table_name").orderBy("modification_time", "path", "recno")
    first = live.withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= preview_rows)

    named = F.filter("fields", lambda f: f["field_name"].isNotNull())
    pairs = F.transform(L.field_values(named, F.col("record")), lambda f: F.concat(
        F.lit('"'), f["name"], F.lit('":'), D.json_value(f["value"], f["type"])))
    as_json = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
    previews = first.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("rn", as_json.alias("j")))).alias("p")
    ).select("table_name", F.transform("p", lambda s: s["j"]).alias("preview"))
    return (
        file_counts.join(counts, "table_name", "left")
        .join(previews, "table_name", "left")
        .select(
            "table_name",
            F.col("files").cast("bigint").alias("files"),
            F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
            F.coalesce("preview", F.array().cast("array<string>")).alias("preview"),
        )
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live record count and a five-row preview of every landing table."""
    return census(landing_files(spark, data_dir))


def dbf_memo_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long texts that memo fields of the branch exports point to, from the memo files."""
    return memo_texts(read_table(spark, data_dir, "branch_files"))


def decode_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source values of all exports that decoding alters or drops, with the reason and their number."""
    fields = dbf.cleaned_fields(all_exports(spark, data_dir)).select(
        dbf.table_name_of(F.substring_index("path", "/", -1)).alias("table_name"), F.upper("field_name").alias("field_name"),
        "field_type", "width", "decimals", D.source_text(F.col("raw")).alias("source_text"))
    # Values repeat a lot, so each is judged once.  The array function keeps the decoders out of
    # generated code, which they would make too large to compile.
    values = fields.where(F.col("source_text").isNotNull()).groupBy(fields.columns).agg(F.count(F.lit(1)).alias("n"))
    reason = F.transform(F.array(F.struct("source_text", "field_type", "width", "decimals")), lambda v: D.loss_reason(
        v["source_text"], v["field_type"], v["width"], v["decimals"]))
    return values.select("*", F.explode(reason).alias("reason")).where(F.col("reason").isNotNull()).groupBy(
        "table_name", "field_name", "source_text", "reason").agg(F.sum("n").alias("n_values"))


def running_profile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The profile of every exported field over all files so far, for each day with files.

    File profiles are kept in ``state_dir``; a later call with the same folder reads only new files.
    """
    store = ProfileStore(spark, state_dir or run_folder(spark, "profiles"))
    store.add(all_exports(spark, data_dir))
    return profile_by_day(store.profiles())
