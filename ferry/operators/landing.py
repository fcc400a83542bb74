"""Typed landing tables: live dBASE records decoded into the columns of a table spec.

Export files of one table may differ in layout (field order, widths, extra or missing
fields).  Each file's descriptor for every wanted column is looked up once, on the
file's row, before the records are exploded; each record then slices and decodes
its fields with built-in expressions.  A wanted field missing from a file is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import clean_text, field_value, typed
from ..sources import dbf
from ..sources.dbf_source import headers_of_folder, scan_folder


@dataclass(frozen=True)
class TableSpec:
    """A landing table: which files belong to it, its staging table, key and columns."""

    match: str
    staging: str
    key: str | None
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def short_name(self) -> str:
        return self.staging.removeprefix("stg_")


# Key columns chosen by the legacy naming convention: the first of these substrings
# found in the lower-cased table name picks the key.
KEY_CONVENTION = (
    ("customer", "CUST_ID"),
    ("employee", "EMP_ID"),
    ("product", "PROD_ID"),
    ("order", "ORDER_ID"),
)

CUSTOMERS = TableSpec(
    "customer", "stg_customers", "CUST_ID",
    (
        ("CUST_ID", "bigint"), ("NAME", "string"), ("CITY", "string"), ("PHONE", "string"),
        ("EMAIL", "string"), ("ADDRESS", "string"), ("STATE", "string"), ("PINCODE", "string"),
        ("CREDIT_LIM", "decimal(12,2)"), ("OPENED", "date"), ("ACTIVE", "boolean"),
        ("NOTES", "string"),
    ),
)
ORDERS = TableSpec(
    "order", "stg_orders", "ORDER_ID",
    (
        ("ORDER_ID", "bigint"), ("CUST_ID", "bigint"), ("ORDER_DT", "date"),
        ("AMOUNT", "decimal(12,2)"), ("STATUS", "string"), ("PAY_MODE", "string"),
        ("CHANNEL", "string"), ("SHIP_CITY", "string"), ("SHIP_DT", "date"),
        ("DISC_PCT", "decimal(5,2)"), ("TAX_AMT", "decimal(10,2)"), ("CURRENCY", "string"),
        ("REP_ID", "bigint"), ("INV_NO", "string"), ("REMARKS", "string"),
        ("UPD_BY", "string"), ("UPD_DT", "date"),
    ),
)
EMPLOYEES = TableSpec(
    "employee", "stg_employees", "EMP_ID",
    (
        ("EMP_ID", "bigint"), ("EMP_NAME", "string"), ("DEPT", "string"), ("DOJ", "date"),
        ("ACTIVE", "boolean"), ("SALARY", "decimal(10,2)"), ("MGR_ID", "bigint"),
        ("CITY", "string"), ("EMAIL", "string"), ("PHONE", "string"),
    ),
)
PRODUCTS = TableSpec(
    "product", "stg_products", "PROD_ID",
    (
        ("PROD_ID", "bigint"), ("PROD_NAME", "string"), ("CATEGORY", "string"),
        ("PRICE", "decimal(10,2)"), ("STOCK", "int"), ("UNIT", "string"),
        ("HSN_CODE", "string"), ("ACTIVE", "boolean"),
    ),
)
STOCKMOV = TableSpec(
    "stockmov", "stockmov", None,
    (
        ("PROD_ID", "bigint"), ("MOV_DT", "date"), ("QTY", "int"), ("WH_CODE", "string"),
        ("REF_NO", "string"), ("REMARK", "string"),
    ),
)

KEYED_SPECS = (CUSTOMERS, ORDERS, EMPLOYEES, PRODUCTS)
ALL_SPECS = KEYED_SPECS + (STOCKMOV,)

LINEAGE = ("_path", "_recno", "_modified")


def key_for(table_name: str) -> str | None:
    """Key column of a landing table by the naming convention (None for no key)."""
    low = table_name.lower()
    for part, key in KEY_CONVENTION:
        if part in low:
            return key
    return None


def key_column_expr(table_name):
    """The naming-convention key as a Column expression over a table-name column."""
    low = F.lower(table_name)
    out = None
    for part, key in KEY_CONVENTION:
        cond = F.contains(low, F.lit(part))
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out.otherwise(F.lit(None).cast("string"))


def spec_for(table_name: str) -> TableSpec | None:
    """The preset spec whose match substring is in ``table_name`` (first by key rule)."""
    low = table_name.lower()
    for spec in (CUSTOMERS, EMPLOYEES, PRODUCTS, ORDERS, STOCKMOV):
        if spec.match in low:
            return spec
    return None


def _descriptor_for(name: str):
    wanted = name.upper()
    return F.try_element_at(
        F.filter("fields", lambda f: F.upper(f["field_name"]) == F.lit(wanted)), F.lit(1)
    )


def wanted_fields(columns: tuple[tuple[str, str], ...]) -> Column:
    """A file's descriptors for the wanted columns, in their order; NULL for a missing field."""
    return F.array(*[_descriptor_for(name) for name, _ in columns])


def decode_records(hdr: DataFrame, columns: tuple[tuple[str, str], ...],
                   keep_deleted: bool = False, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Decode the records of parsed files (:func:`dbf.headers`) into typed columns.

    Output: _path, _recno, _modified, the typed columns and, with ``keep_deleted``,
    the ``_deleted`` flag (otherwise deleted records are dropped).  Columns named in
    ``keep_text`` also give their cleaned text, as ``_text_<name>``.
    """
    recs = dbf.records(hdr.withColumn("_slots", wanted_fields(columns)), extra=["_slots"])
    return decode_slots(recs, columns, keep_deleted, keep_text)


def first_records(hdr: DataFrame, columns: tuple[tuple[str, str], ...], n: int) -> DataFrame:
    """The first ``n`` rows of :func:`decode_records` in source order; only these are decoded."""
    live = dbf.records(hdr.withColumn("_slots", wanted_fields(columns)), extra=["_slots"]).filter(~F.col("deleted"))
    return decode_slots(live.orderBy("modification_time", "path", "recno").limit(n), columns)


def decode_slots(recs: DataFrame, columns: tuple[tuple[str, str], ...],
                 keep_deleted: bool = False, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode_records` for records that carry their ``_slots`` (:func:`wanted_fields`)."""
    if not keep_deleted:
        recs = recs.filter(~F.col("deleted"))
    # All fields go through one array function: one small decoder serves every column,
    # where an expression per column makes a method too large for the JVM to compile.
    decoded = recs.select(
        F.col("path").alias("_path"), F.col("recno").alias("_recno"), F.col("modification_time").alias("_modified"),
        F.col("deleted").alias("_deleted"), F.explode(F.array(field_values(F.col("_slots"), F.col("record")))).alias("_values"))
    out = [F.col(c) for c in LINEAGE]
    for i, (name, target) in enumerate(columns):
        field = F.col("_values")[i]
        out.append(typed(field["value"], target).alias(name))
        if name in keep_text:
            out.append(field["text"].alias(f"_text_{name}"))
    if keep_deleted:
        out.append(F.col("_deleted"))
    return decoded.select(*out)


def field_values(fields: Column, record: Column) -> Column:
    """The fields of a record by its file's own definitions, as structs of name, type, cleaned text and value."""
    texts = F.transform(fields, lambda d: F.struct(clean_text(dbf.field_raw(record, d)).alias("text"), d.alias("d")))
    return F.transform(texts, lambda f: F.struct(
        f["d"]["field_name"].alias("name"), f["d"]["field_type"].alias("type"), f["text"],
        field_value(f["text"], f["d"]["field_type"], f["d"]["width"], f["d"]["decimals"]).alias("value")))


def table_headers(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parsed headers of every readable file whose table name contains ``spec.match``."""
    return dbf.headers(files).filter(F.contains("table_name", F.lit(spec.match)))


def table_paths(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Paths of the files that :func:`table_headers` parses, found without reading their contents."""
    return dbf.catalog(files).filter(
        F.contains("table_name", F.lit(spec.match)) & (F.col("length") >= dbf.HEADER_MIN)).select("path")


def landing_table(files: DataFrame, spec: TableSpec, keep_deleted: bool = False) -> DataFrame:
    """Typed rows of every readable file whose table name contains ``spec.match``."""
    return decode_records(table_headers(files, spec), spec.columns, keep_deleted=keep_deleted)


def folder_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """:func:`landing_table` for the files below a folder, read in ranges of records."""
    hdr = headers_of_folder(spark, folder).filter(F.contains("table_name", F.lit(spec.match)))
    slots = hdr.select("path", "modification_time", wanted_fields(spec.columns).alias("_slots"))
    return decode_slots(scan_folder(spark, folder).join(slots, "path"), spec.columns)


class FramedTables:
    """The live records of all tables of a landing area, cut out of their files in one pass.

    They lie by table below ``folder``, so each table is decoded from its own records and
    the files are read once however many tables and layouts there are.
    """

    def __init__(self, files: DataFrame, folder: str):
        spark, self.files = files.sparkSession, files
        hdr = dbf.headers(files)
        hdr.drop("content").write.parquet(f"{folder}/headers")
        live = dbf.records(hdr).filter(~F.col("deleted")).drop("modification_time")
        live.write.partitionBy("table_name").parquet(f"{folder}/records")
        self.headers = spark.read.schema(hdr.drop("content").schema).parquet(f"{folder}/headers")
        self.records = spark.read.schema(live.schema).parquet(f"{folder}/records")

    def rows(self, table_name: str, columns: tuple[tuple[str, str], ...], keep_text: tuple[str, ...] = ()) -> DataFrame:
        """The typed live rows of one table (:func:`decode_records`)."""
        mine = F.col("table_name") == table_name
        slots = self.headers.filter(mine).select("path", "modification_time", wanted_fields(columns).alias("_slots"))
        return decode_slots(self.records.filter(mine).join(slots, "path"), columns, keep_text=keep_text)


def file_columns(files: DataFrame) -> DataFrame:
    """Named fields of every readable file with their position among named fields."""
    return (
        dbf.headers(files)
        .select("path", "table_name", "modification_time",
                F.filter("fields", lambda f: f["field_name"].isNotNull()).alias("named"))
        .select("path", "table_name", "modification_time", F.posexplode("named").alias("pos", "f"))
        .select(
            "path", "table_name", "modification_time",
            (F.col("pos") + 1).alias("ordinal"),
            F.col("f.field_name").alias("field_name"),
            F.col("f.field_type").alias("field_type"),
            F.col("f.width").alias("width"),
            F.col("f.decimals").alias("decimals"),
        )
    )


def spark_type_name(letter: str | None, width: int, decimals: int) -> str:
    """Spark type of a field descriptor (driver-side twin of the Column version)."""
    letter = (letter or "").upper()
    if letter == "N" and decimals == 0:
        return "int" if width <= 9 else ("bigint" if width <= 18 else f"decimal({min(width, 38)},0)")
    if letter == "N":
        return f"decimal({min(width, 38)},{decimals})"
    return {"D": "date", "L": "boolean"}.get(letter, "string")


def first_file_fields(files: DataFrame) -> DataFrame:
    """Per table: the descriptors of its first readable file (modification time, then path)."""
    return _first_fields(dbf.headers(files, keep_content=False))


def _first_fields(hdr: DataFrame) -> DataFrame:
    return hdr.groupBy("table_name").agg(
        F.min_by(F.struct("path", "fields"), F.struct("modification_time", "path")).alias("f")
    ).select("table_name", F.col("f.path").alias("path"), F.col("f.fields").alias("fields"))


def first_file_layouts(files: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """Per table, the named fields of its first readable file as (name, spark type,
    letter).  Header metadata only: one small row per table is read to the driver."""
    return header_layouts(dbf.headers(files, keep_content=False))


def header_layouts(hdr: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """:func:`first_file_layouts` of parsed headers."""
    out = {}
    for row in _first_fields(hdr).collect():
        out[row["table_name"]] = [
            (f["field_name"], spark_type_name(f["field_type"], f["width"], f["decimals"]),
             (f["field_type"] or "").upper())
            for f in row["fields"] if f["field_name"] is not None
        ]
    return out


PRESETS = {spec.short_name: spec for spec in ALL_SPECS}


def spec_for_table(table_name: str, layout: list[tuple[str, str, str]] | None) -> TableSpec:
    """The preset of a landing table, or one derived from its first file's layout."""
    if table_name in PRESETS:
        return PRESETS[table_name]
    key = key_for(table_name)
    cols = tuple((key if key and n.upper() == key else n, t) for n, t, _ in (layout or []))
    return TableSpec(table_name, table_name, key, cols)


def table_rows(files: DataFrame, table_name: str, spec: TableSpec) -> DataFrame:
    """Typed live rows of the files whose table name is exactly ``table_name``."""
    hdr = dbf.headers(files).filter(F.col("table_name") == table_name)
    return decode_records(hdr, spec.columns)
