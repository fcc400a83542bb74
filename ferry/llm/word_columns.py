"""Word arrays of text columns, as built-in column expressions.

A word is a run of ASCII letters or digits and non-ASCII characters; A to Z count
as a to z and no other letter changes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + _SEPARATORS,
                        ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def text_hash(text: Column) -> Column:
    """A hash that tells texts under one key apart; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def split_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``_text`` (a hash of the text) and ``w``, the words of each document.

    The words pass through a generator so that they are split once: the optimizer would
    otherwise repeat the splitting wherever they are used, even for each element of an array.
    """
    return docs.select(F.col(key), text_hash(F.col(text)).alias("_text"),
                       F.explode(F.array(words(F.col(text)))).alias("w"))
