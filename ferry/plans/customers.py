"""Jobs over everything known of customers: their history and their identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing as L
from ..operators.history import row_versions
from ..operators.identities import merge_rows, move_orders, same_person
from ..session import run_folder
from ..sources.tables import all_exports, read_table


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer over all exports, branch offices included, with its
    period of validity; staging keeps only the latest."""
    rows = L.landing_table(all_exports(spark, data_dir), L.CUSTOMERS)
    return row_versions(rows, L.CUSTOMERS.key, L.CUSTOMERS.column_names)


def _known_customers(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Customer rows of staging and of the branch exports.  Branch rows whose id is not written
    in digits only are left out."""
    hdr = L.table_headers(read_table(spark, data_dir, "branch_files"), L.CUSTOMERS)
    wanted = tuple(c for c in L.CUSTOMERS.columns if c[0] in columns)
    branch = L.decode_records(hdr, wanted, keep_text=("CUST_ID",)).filter(F.col("_text_CUST_ID").rlike("^[0-9]+$"))
    return read_table(spark, data_dir, "stg_customers").select(*columns).union(branch.select(*columns))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that belong to one person, by shared phones and e-mails in staging and
    in the branch exports."""
    rows = _known_customers(spark, data_dir, ("CUST_ID", "PHONE", "EMAIL"))
    return same_person(rows.toDF("id", "phone", "email")).withColumnRenamed("id", "CUST_ID")


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master row for each person, with the person's ids and number of orders.

    The masters, all orders under their new customer ids, and the map from old to new ids are
    written below the checkpoint folder as customers, orders and customer_ids.
    """
    folder = run_folder(spark, "merged-customers")
    rows = _known_customers(spark, data_dir, tuple(L.CUSTOMERS.column_names))
    same_person(rows.select("CUST_ID", "PHONE", "EMAIL").toDF("id", "phone", "email")).select(
        F.col("id").alias("CUST_ID"), "person_id").write.parquet(f"{folder}/customer_ids")
    ids, orders = spark.read.parquet(f"{folder}/customer_ids"), read_table(spark, data_dir, "stg_orders")
    move_orders(orders, ids).write.parquet(f"{folder}/orders")
    merge_rows(rows, ids, orders).write.parquet(f"{folder}/customers")
    return spark.read.parquet(f"{folder}/customers")
