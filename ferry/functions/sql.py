"""SQL literal rendering for a MySQL-style target.

NULL gives ``NULL``; booleans ``1`` / ``0``; integers their digits; decimals their
declared scale (``1500.50``); dates ``'YYYY-MM-DD'``; text single-quoted with each
quote and each backslash doubled, other characters kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_text(c: Column) -> Column:
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def literal(c: Column, dtype: T.DataType) -> Column:
    """SQL literal text of a typed column."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("1")).when(~c, F.lit("0"))
    elif isinstance(dtype, (T.IntegralType, T.DecimalType)):
        text = c.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = c.cast("string")
    elif isinstance(dtype, T.DateType):
        text = quote_text(F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        text = quote_text(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    else:
        text = quote_text(c.cast("string"))
    return F.coalesce(text, F.lit("NULL"))


def field_literal(value: Column, field_type: Column) -> Column:
    """SQL literal of a dBASE field's decoded value (``decode.field_value``) and type letter."""
    bare = F.when(field_type == "N", value).when(field_type == "L", F.when(value == "true", "1").when(value == "false", "0"))
    return F.coalesce(F.when(field_type.isin("N", "L"), bare).otherwise(quote_text(value)), F.lit("NULL"))


def row_tuple(df_schema: T.StructType) -> Column:
    """'(' + literals of every column joined by ', ' + ')'."""
    parts = [literal(F.col(f.name), f.dataType) for f in df_schema.fields]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))
