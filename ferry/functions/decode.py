"""Column expressions that turn raw dBASE field bytes into typed values.

Every function here takes and returns a ``Column`` and is built only from Spark's
built-in expressions, so decoding stays inside whole-stage code generation.

The rules follow the legacy loader's lenient reading of numbers:

* text fields keep printable ASCII only (bytes 32..126), trimmed, blank as NULL;
* integers keep their digits only and are negative only on a leading ``-``;
* decimals take the digits before the first dot as the integer part and every later
  digit as the fraction (no implied decimal point), rounded half away from zero;
* dates are ``YYYYMMDD`` (or ``YYYY-MM-DD`` for other lengths) and must be real;
* logicals read ``Y/T/1`` as true and ``N/F/0`` as false, in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every single-byte character a legacy text field may hold that is not printable
# ASCII: control bytes 0..31 and bytes 127..255 (read as ISO-8859-1).
_UNPRINTABLE = "".join(chr(c) for c in list(range(0, 32)) + list(range(127, 256)))

def clean_text(raw: Column) -> Column:
    """Printable ASCII only, spaces trimmed at both ends, empty as NULL."""
    text = F.decode(raw, "ISO-8859-1")
    kept = F.translate(text, _UNPRINTABLE, "")
    return F.nullif(F.trim(kept), F.lit(""))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, "^0+", "")


def _sign(text: Column) -> Column:
    return F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))


def _unscaled(text: Column, scale: Column) -> Column:
    """Digits of the reading rounded half away from zero to ``scale`` decimals, as
    the unsigned unscaled integer (decimal(38,0)); NULL beyond 38 digits.

    Rounding half up looks only at the digit after the last kept one, so the
    fraction is padded (or cut) to ``scale + 1`` digits and that digit decides.
    """
    parts = F.split(text, "[.]", 2)
    int_digits = _strip_zeros(_digits(F.get(parts, 0)))
    frac = F.rpad(_digits(F.coalesce(F.get(parts, 1), F.lit(""))), scale + 1, F.lit("0"))
    kept = F.concat(int_digits, F.substring(frac, F.lit(1), scale))
    kept = F.when(kept == "", F.lit("0")).otherwise(kept)
    round_up = F.substring(frac, scale + 1, F.lit(1)) >= F.lit("5")
    base = F.when(F.length(kept) <= 38, kept.try_cast("decimal(38,0)"))
    return (base + F.when(round_up, F.lit(1)).otherwise(F.lit(0))).try_cast("decimal(38,0)")


def _exact_number(text: Column, width: Column, scale: Column) -> Column:
    """The number in an ``N(width, scale)`` field's cleaned text, written out in full.

    The integer part is the digits before the first dot, the fraction every later
    digit; no digits read as 0.  The value is rounded half away from zero to
    ``scale`` decimals and is NULL when it then needs more than ``width - scale``
    integer digits.
    """
    unscaled = _unscaled(text, scale)
    u = unscaled.cast("string")
    padded = F.when(F.length(u) <= scale, F.lpad(u, scale + 1, F.lit("0"))).otherwise(u)
    n = F.length(padded)
    literal = F.when(scale == 0, u).otherwise(
        F.concat(F.substring(padded, F.lit(1), n - scale), F.lit("."),
                 F.substring(padded, n - scale + 1, scale))
    )
    int_digits = F.when(unscaled == 0, F.lit(0)).otherwise(F.greatest(F.length(u) - scale, F.lit(0)))
    return F.when(text.isNotNull() & (int_digits <= width - scale), F.concat(F.when(unscaled != 0, _sign(text)).otherwise(""), literal))


def decode_decimal(text: Column, width: Column, scale: Column) -> Column:
    """Exact decimal of an ``N(width, scale)`` field's cleaned text, as decimal(38, 6)."""
    return _exact_number(text, width, scale).try_cast("decimal(38,6)")


def _reading(text: Column) -> Column:
    """Unrounded decimal reading of cleaned text as decimal(38,18).

    The fraction is cut (not rounded) to 18 digits, which keeps half-up rounding to
    any scale below 18 exact; more than 20 integer digits give NULL.
    """
    parts = F.split(text, "[.]", 2)
    int_digits = _digits(F.get(parts, 0))
    frac = F.substring(_digits(F.coalesce(F.get(parts, 1), F.lit(""))), 1, 18)
    literal = F.concat(_sign(text), F.lit("0"), int_digits, F.lit("."), frac, F.lit("0"))
    return literal.try_cast("decimal(38,18)")


def decode_integer(text: Column) -> Column:
    """64-bit integer of an ``N(width, 0)`` field's cleaned text.

    Text with a dot is the decimal reading rounded half away from zero; otherwise
    non-digits are ignored, no digits is 0, and the sign comes from a leading ``-``.
    Values outside the signed 64-bit range are NULL.
    """
    digits = _strip_zeros(_digits(text))
    plain = F.when(F.length(digits) <= 19, F.concat(_sign(text), F.lit("0"), digits).try_cast("bigint"))
    dotted = F.round(_reading(text), 0).try_cast("bigint")
    return F.when(F.contains(text, F.lit(".")), dotted).otherwise(plain)


def decode_date(text: Column) -> Column:
    """Date of a ``D`` field's cleaned text; malformed or impossible dates are NULL."""
    compact = F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    dashed = F.when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
    return F.when(F.length(text) == 8, compact).otherwise(dashed)


def decode_logical(text: Column) -> Column:
    """Boolean of an ``L`` field's cleaned text: Y/T/1 true, N/F/0 false, else NULL."""
    up = F.upper(text)
    return F.when(up.isin("Y", "T", "1"), F.lit(True)).when(
        up.isin("N", "F", "0"), F.lit(False)
    ).otherwise(F.lit(None).cast("boolean"))


def sql_type(field_type: Column, width: Column, decimals: Column) -> Column:
    """Staging SQL type name of a field descriptor."""
    t = F.upper(field_type)
    return (
        F.when(t == "C", F.format_string("VARCHAR(%d)", width))
        .when((t == "N") & (decimals == 0), F.lit("INT"))
        .when(t == "N", F.format_string("DECIMAL(%d,%d)", width, decimals))
        .when(t == "D", F.lit("DATE"))
        .when(t == "L", F.lit("BOOLEAN"))
        .when(t == "M", F.lit("TEXT"))
        .otherwise(F.lit("VARCHAR(255)"))
    )


def spark_type(field_type: Column, width: Column, decimals: Column) -> Column:
    """Spark SQL type name of a field descriptor (the typed column's type)."""
    t = F.upper(field_type)
    return (
        F.when((t == "N") & (decimals == 0) & (width <= 9), F.lit("int"))
        .when((t == "N") & (decimals == 0) & (width <= 18), F.lit("bigint"))
        .when(
            t == "N",
            F.format_string("decimal(%d,%d)", F.least(width, F.lit(38)), decimals),
        )
        .when(t == "D", F.lit("date"))
        .when(t == "L", F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def field_value(text: Column, field_type: Column, width: Column, decimals: Column) -> Column:
    """A field's decoded value as text that casts to its type: numbers at the field's own
    scale, dates as YYYY-MM-DD, logicals as true or false, other types as they are.

    Most numbers are already written that way and pass a single pattern.
    """
    dot = F.instr(text, ".")
    int_digits = F.when(dot > 0, dot - 1).otherwise(F.length(text))
    fraction = F.when(dot > 0, F.length(text) - dot).otherwise(0)
    written_out = text.rlike("^(0|[1-9][0-9]*)([.][0-9]+)?$") & (fraction == decimals) & (int_digits <= width - decimals)
    return (
        F.when(field_type == "N", F.when(written_out, text).otherwise(_exact_number(text, width, decimals)))
        .when(field_type == "D", decode_date(text).cast("string"))
        .when(field_type == "L", decode_logical(text).cast("string"))
        .otherwise(text)
    )


def typed(value: Column, target: str) -> Column:
    """A :func:`field_value` as a column of Spark type ``target``; NULL if it does not fit.
    Whole-number columns round half away from zero."""
    if target in ("bigint", "int", "smallint", "tinyint"):
        value = value.try_cast("decimal(38,0)")
    return value if target == "string" else value.try_cast(target)


def json_value(value: Column, field_type: Column) -> Column:
    """A :func:`field_value` as JSON text: numbers and logicals bare, the rest quoted, NULL as null.

    Cleaned text is printable ASCII, so only quotes and backslashes need escaping.
    """
    quoted = F.concat(F.lit('"'), F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"'))
    return F.coalesce(F.when(field_type.isin("N", "L"), value).otherwise(quoted), F.lit("null"))


def source_text(raw: Column) -> Column:
    """A field's bytes as characters, without spaces and NULs around them; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.decode(raw, "ISO-8859-1"), "^[ \\x00]+|[ \\x00]+$", ""), F.lit(""))


def _plain_number(number: Column) -> Column:
    """Equal text for equal numbers: no zeros in front or behind, and no sign of zero."""
    bare = F.regexp_replace(number, r"^(-?)0*([0-9]*)(?:[.]([0-9]*?)0*)?$", "$1$2.$3")
    return F.when(bare == "-.", ".").otherwise(bare)


def loss_reason(source: Column, field_type: Column, width: Column, decimals: Column) -> Column:
    """Why decoding alters or drops a field's :func:`source_text`; NULL if it does not.

    CHARACTERS: it has characters that cleaning deletes.  NUMBER, DATE, LOGICAL: it is not
    written as such a value, or reads as NULL or as another number.
    """
    number = F.when(decimals == 0, decode_integer(source).cast("string")).otherwise(decode_decimal(source, width, decimals).cast("string"))
    # Most numbers are written in full and fit; only the others are decoded to compare them.
    dot = F.instr(source, ".")
    whole = F.length(F.translate(F.when(dot > 0, F.substring(source, F.lit(1), dot - 1)).otherwise(source), "-", ""))
    fits = (whole <= F.least(width - decimals, F.lit(18))) & ((dot == 0) | (F.length(source) - dot <= F.least(decimals, F.lit(6))))
    kept = source.rlike("^-?[0-9]+([.][0-9]*)?$") & fits | source.rlike(r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$") & (_plain_number(number) == _plain_number(source))
    return (
        F.when(source.rlike(r"[^\x20-\x7E]"), "CHARACTERS")
        .when((field_type == "N") & ~F.coalesce(kept, F.lit(False)), "NUMBER")
        .when((field_type == "D") & decode_date(source).isNull(), "DATE")
        .when((field_type == "L") & decode_logical(source).isNull(), "LOGICAL")
    )
