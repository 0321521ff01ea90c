"""The snapshot dialect: how a typed row becomes one pipe-delimited record and back.

Rules of the dialect, as the landing area holds it:

* ``|`` separates fields; the first line of each file is the header of column names;
* null is an empty field, empty text is ``""``;
* text is trimmed of leading and trailing spaces and tabs;
* a field holding ``|``, a double quote or a line break is put in double quotes,
  each inner double quote written as ``\\"``; a quoted line break continues the
  record on the next line (exports also double the backslashes in quotes, so that
  text ending in one can be read back);
* decimals are plain, zero with more than six places in scientific form (``0E-20``);
* dates ``yyyy-MM-dd``; binary as upper-case hex byte pairs in brackets (``[00 07 D1]``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"

# Pattern of one field behind its separator: a double-quoted field whose inner quotes are escaped
# as \", or any run of characters other than the separator.  Group 1 is the field text.
FIELD_PATTERN = r'\|("(?:\\"|[^"])*"|[^|]*)'

# Options of Spark's CSV writer that produce the dialect from pre-rendered text.
WRITE_OPTIONS = {
    "header": "true",
    "sep": SEPARATOR,
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options of Spark's CSV reader for the dialect.  The null token is set to a
# value that cannot occur, so that a quoted empty field reads back as empty text
# and an empty field as null, exactly as landed.
READ_OPTIONS = {
    "header": "true",
    "sep": SEPARATOR,
    "quote": '"',
    "escape": "\\",
    "multiLine": "true",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_display(col: Column | str) -> Column:
    """``[00 07 D1]``: upper-case hex byte pairs separated by spaces, in brackets."""
    h = F.hex(_col(col))
    return F.concat(F.lit("["), F.regexp_replace(h, "(..)(?!$)", "$1 "), F.lit("]"))


def binary_from_display(col: Column | str) -> Column:
    """Inverse of :func:`binary_display`."""
    return F.unhex(F.regexp_replace(_col(col), r"[\[\] ]", ""))


def decimal_text(col: Column | str, scale: int) -> Column:
    """Plain decimal text; zero keeps Java's scientific form when the scale exceeds six."""
    c = _col(col)
    if scale > 6:
        return F.when(c == F.lit(0), F.lit(f"0E-{scale}")).otherwise(c.cast("string"))
    return c.cast("string")


def value_text(col: Column | str, dtype: T.DataType) -> Column:
    """Render a typed value as the unquoted text the dialect writes (null stays null)."""
    c = _col(col)
    if isinstance(dtype, T.StringType):
        return F.trim(c, F.lit(" \t"))
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c, dtype.scale)
    if isinstance(dtype, T.BinaryType):
        return binary_display(c)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("timestamp_ntz").cast("string")
    return c.cast("string")


def quote_field(text: Column) -> Column:
    """Quote one rendered value as exports do; null becomes an empty field."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when(text == F.lit(""), F.lit('""'))
            .when(text.rlike('[|"\n\r]'), quoted)
            .otherwise(text))


def record_text(texts: list[Column]) -> Column:
    """Join rendered values into one record of the dialect."""
    return F.concat_ws(SEPARATOR, *[quote_field(t) for t in texts])


def split_fields(record: Column | str) -> Column:
    """Split a record into its raw fields, keeping separators inside quotes.

    With a separator in front every field has one, so that an empty first field counts too.
    """
    return F.regexp_extract_all(F.concat(F.lit(SEPARATOR), _col(record)), F.lit(FIELD_PATTERN), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and the escapes of inner quotes; other text is kept as landed."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike('(?s)^".*"$') & (F.length(field) >= 2),
                  F.replace(inner, F.lit('\\"'), F.lit('"'))).otherwise(field)


def unescaped_quote_parity(line: Column | str) -> Column:
    """1 when the line holds an odd number of unescaped double quotes, else 0.

    A line that leaves a quote open continues its record on the next line.
    """
    stripped = F.regexp_replace(_col(line), r'\\"', "")
    n = F.length(stripped) - F.length(F.replace(stripped, F.lit('"'), F.lit("")))
    return (n % F.lit(2)).cast("int")
