"""The four keyed staging tables and their keys, read from a data folder or a state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.incremental import StagingState
from ..session import run_folder
from ..sources.tables import read_table

# Short staging table name -> (stored table, key column).
STAGING = {
    "customers": ("stg_customers", "CUST_ID"),
    "orders": ("stg_orders", "ORDER_ID"),
    "employees": ("stg_employees", "EMP_ID"),
    "products": ("stg_products", "PROD_ID"),
}
KEYS = {name: key for name, (_, key) in STAGING.items()}


def staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Short name -> staging DataFrame, in a fixed order."""
    return {name: read_table(spark, data_dir, table) for name, (table, _) in STAGING.items()}


def staging_state(spark: SparkSession, data_dir: str, state_dir: str | None, label: str) -> StagingState:
    """The staging state kept in ``state_dir``, or a new one; it starts from the staging tables."""
    initial = {table: read_table(spark, data_dir, table) for table, _ in STAGING.values()}
    return StagingState(spark, state_dir or run_folder(spark, label), initial)
