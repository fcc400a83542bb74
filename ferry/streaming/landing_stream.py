"""Apply landing files to staging continuously as they arrive (Structured Streaming).

Every micro-batch of newly listed files is decoded and applied with
``foreachBatch``:

* keyed tables keep, per key, the source row with the greatest export order
  (modification time, path, record number) -- the staging state stores that
  lineage, so a file arriving late never overwrites a row from a later file and
  the end state equals a batch sync over all files, whatever the arrival order;
  target rows of keys no file carries stay as they are;
* keyless tables append each file into its own partition with dynamic overwrite;
* a ledger partition per applied file records its row counts; unreadable files
  and files missing their key field are logged as errors and skipped.

Replaying a micro-batch after a restart rewrites the same partitions and merges
the same rows again, which changes nothing, so no file is applied twice.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import landing as L
from ..operators import load as LD
from ..operators.audit import AuditStore
from ..plans.staging import STAGING
from ..session import run_folder
from ..sources import dbf
from ..sources.store import TableStore
from ..sources.tables import read_table, stream_table

LEDGER = "_ledger"


def _empty(spark: SparkSession, spec: L.TableSpec) -> DataFrame:
    fields = [T.StructField(c, T._parse_datatype_string(t)) for c, t in spec.columns]
    return spark.createDataFrame([], T.StructType(fields))


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at a path, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_ordered(state: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Merge source rows (with lineage) into a state that keeps lineage.

    Per key with any source row: the row with the greatest lineage order wins.
    Rows without lineage (the original target) stay only for keys no source
    row carries."""
    cols = columns + [c for c, _ in LD.LINEAGE_TYPES]
    src_state = state.filter(F.col("_path").isNotNull()).select(*cols)
    incoming = source.filter(F.col(key).isNotNull()).select(*cols)
    sourced = src_state.unionByName(incoming)
    order = F.struct(*[F.col(c) for c in LD.SOURCE_ORDER])
    others = [c for c in cols if c != key]
    winners = sourced.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_w")).select(
        key, *[F.col("_w")[c].alias(c) for c in others])
    original = state.filter(F.col("_path").isNull()).select(*cols)
    kept = original.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*cols))


class StagingSink:
    """foreachBatch handler that applies each batch of files to staging."""

    def __init__(self, spark: SparkSession, root: str, targets: dict[str, DataFrame]):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, f"{root}/staging")
        self.audit = AuditStore(f"{root}/audit")
        self.run_id = self.audit.new_run_id()
        self.targets = targets

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        batch = batch.filter(F.lower(F.col("path")).endswith(".dbf"))
        bad = batch.filter(F.col("length") < dbf.HEADER_MIN).select("path")
        self.audit.append_errors(self.run_id, bad.select(
            F.lit("STREAM_FILE").alias("context"), F.concat(F.lit("Unreadable file skipped: "), "path").alias("error")))
        # Files are cut into records once for all tables; no later step sees a whole file.
        folder = f"{self.root}/batches/{uuid.uuid4().hex[:12]}"
        framed = L.FramedTables(batch, folder)
        layouts = L.header_layouts(framed.headers)
        status = LD.header_keys(framed.headers).withColumn("ok", F.col("key_column").isNull() | F.col("_key").isNotNull())
        missing = status.filter(~F.col("ok"))
        self.audit.append_errors(self.run_id, missing.select(
            F.lit("STREAM_FILE").alias("context"),
            F.format_string("Key column %s missing; file skipped: %s", F.col("key_column"), F.col("path")).alias("error")))
        framed.headers = status.filter("ok").select(*framed.headers.columns)
        for name, layout in sorted(layouts.items()):
            spec = L.spec_for_table(name, layout)
            if name not in L.PRESETS:
                spec = self._fixed_columns(spec)
            key = spec.key
            counted = tuple(c for c in spec.columns if c[0] == key) or spec.columns[:1]
            ledger = framed.rows(name, counted).groupBy("_path").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col(key).isNull() if key else F.lit(False)).alias("rejected"))
            # Files of this table with no live rows still count as applied.
            table_files = framed.headers.filter(F.col("table_name") == name).select(F.col("path").alias("_path"))
            ledger = table_files.join(ledger, "_path", "left").select(
                F.lit(name).alias("table_name"), "_path",
                F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                F.coalesce("rejected", F.lit(0)).alias("rejected"))
            rows = framed.rows(name, spec.columns)
            if key:
                if self.store.exists(spec.staging):
                    state = self.store.read(spec.staging)
                else:
                    target = self.targets.get(spec.staging)
                    target = target.select(*spec.column_names) if target is not None else _empty(spark, spec)
                    state = LD.with_null_lineage(target)
                # Only the last row of each key is decoded into the merge, which reads it twice.
                latest = f"{folder}/latest/{spec.staging}"
                LD.latest_per_key(rows, key, [*spec.column_names, *LD.SOURCE_ORDER]).write.parquet(latest)
                merged = merge_ordered(state, spark.read.parquet(latest), key, spec.column_names)
                self.store.write(spec.staging, merged)
                self.store.publish()
            else:
                LD.append_files(rows, f"{self.root}/staging/{spec.staging}", spec.column_names)
            (ledger.withColumn(LD.SOURCE_FILE, LD.source_file_id(F.col("_path")))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("table_name", LD.SOURCE_FILE).parquet(f"{self.root}/{LEDGER}"))

    def _fixed_columns(self, spec: L.TableSpec) -> L.TableSpec:
        """The columns that the table's first file gave it; later files never change them."""
        path = f"{self.root}/layouts/{spec.staging}"
        first = _written(self.spark, path)
        if first is None:
            self.spark.createDataFrame(list(spec.columns), "name string, type string").coalesce(1).write.parquet(path)
            return spec
        types = {r["name"]: r["type"] for r in first.collect()}
        return replace(spec, columns=tuple(types.items()))

    def summary(self) -> DataFrame:
        spark = self.spark
        ledger = spark.read.parquet(f"{self.root}/{LEDGER}")
        applied = ledger.groupBy("table_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("rows_read").cast("bigint").alias("rows_read"),
            F.sum("rejected").cast("bigint").alias("rejected"))
        sizes = []
        for name in [r["table_name"] for r in applied.select("table_name").collect()]:
            spec = L.spec_for_table(name, [])
            if self.store.exists(spec.staging):
                n = self.store.read(spec.staging).count()
            else:
                appended = _written(spark, f"{self.root}/staging/{spec.staging}")
                n = appended.count() if appended is not None else 0
            sizes.append((name, n))
        size_df = spark.createDataFrame(sizes, "table_name string, rows_after bigint")
        return applied.join(size_df, "table_name", "left").select(
            "table_name", "files", "rows_read", "rejected", "rows_after")


def run_stream(spark: SparkSession, stream: DataFrame, root: str, targets: dict[str, DataFrame]) -> DataFrame:
    """Apply every file of ``stream`` available now to the staging tables below ``root``.

    Progress and staging live in ``root``: calling it again continues from there.
    """
    sink = StagingSink(spark, root, targets)
    stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return sink.summary()


def landing_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landing file available now as a stream; return the final state."""
    targets = {table: read_table(spark, data_dir, table) for table, _ in STAGING.values()}
    return run_stream(spark, stream_table(spark, data_dir, "landing_files"), run_folder(spark, "landing-stream"), targets)
