"""Schema evolution jobs over the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evolve as E
from ..operators import quality as Q
from ..session import run_folder
from ..sources.tables import read_table
from .quality import USERS_CONSTRAINTS


def users_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every users row at the latest schema; the upgraded table is written and its
    constraint violations counted."""
    users = read_table(spark, data_dir, "app_users")
    upgraded = E.upgrade(users, E.USERS_VERSIONS)
    folder = run_folder(spark, "users-upgrade")
    upgraded.write.mode("overwrite").parquet(f"{folder}/users")
    written = spark.read.parquet(f"{folder}/users")
    Q.constraint_violations(written, USERS_CONSTRAINTS).write.mode("overwrite").parquet(f"{folder}/violations")
    return written


def users_schema_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table returned to its first schema version and rewritten."""
    users = read_table(spark, data_dir, "app_users")
    rolled = E.rollback(users, E.USERS_VERSIONS, 1)
    folder = run_folder(spark, "users-rollback")
    rolled.write.mode("overwrite").parquet(f"{folder}/users")
    return spark.read.parquet(f"{folder}/users")
