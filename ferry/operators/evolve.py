"""Schema evolution of a table's rows across versioned schemas.

A versioned schema is a list of (column, Spark type) per version.  Upgrading
brings every row, whatever version wrote it, to the latest schema: a column the
row's version did not have is NULL (or its declared default), existing columns
are copied unchanged.  Rolling back drops the columns later versions added; a
column already absent is left alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SchemaVersion:
    version: int
    adds: tuple[tuple[str, str], ...]
    defaults: dict = field(default_factory=dict)


def columns_at(versions: list[SchemaVersion], version: int) -> list[tuple[str, str]]:
    cols: list[tuple[str, str]] = []
    for v in sorted(versions, key=lambda x: x.version):
        if v.version <= version:
            cols.extend(v.adds)
    return cols


def upgrade(df: DataFrame, versions: list[SchemaVersion], version_col: str = "schema_version") -> DataFrame:
    """Rows of any version brought to the latest schema; version set to the latest."""
    ordered = sorted(versions, key=lambda x: x.version)
    latest = ordered[-1].version
    out = []
    for v in ordered:
        for name, typ in v.adds:
            default = v.defaults.get(name)
            fill = F.lit(default).cast(typ) if default is not None else F.lit(None).cast(typ)
            value = F.col(name).cast(typ) if name in df.columns else F.lit(None).cast(typ)
            out.append(F.when(F.col(version_col) >= v.version, value).otherwise(fill).alias(name))
    return df.select(*out, F.lit(latest).cast("int").alias(version_col))


def rollback(df: DataFrame, versions: list[SchemaVersion], to_version: int,
             version_col: str = "schema_version") -> DataFrame:
    """Drop the columns added after ``to_version`` (absent ones are ignored)."""
    later = [name for v in versions if v.version > to_version for name, _ in v.adds]
    kept = [c for c, _ in columns_at(versions, to_version)]
    return df.drop(*later).select(*kept, F.lit(to_version).cast("int").alias(version_col))


# The users table: version 1 creates it, 2 adds email, 4 adds age.
USERS_VERSIONS = [
    SchemaVersion(1, (("id", "bigint"), ("username", "string"), ("created_at", "timestamp_ntz"))),
    SchemaVersion(2, (("email", "string"),)),
    SchemaVersion(4, (("age", "int"),)),
]
