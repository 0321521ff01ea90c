"""Temporal conversions of the extract, independent of the session time zone.

The source date-times are zoneless.  Rendering them through ``date_format``
would pass them through the session zone, so these expressions build the text
from the zoneless value itself; fractions of a second are dropped, never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWENTY_FOUR_HOUR = "yyyy-MM-dd HH:mm:ss"
TWELVE_HOUR = "yyyy-MM-dd hh:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(col: Column | str, pattern: str = TWENTY_FOUR_HOUR) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` or, with ``hh``, on a 12-hour clock.

    The 12-hour form carries no AM/PM marker, so 00:10 and 12:10 both read 12:10.
    Other patterns fall back to ``date_format``.
    """
    ts = _col(col).cast("timestamp_ntz")
    text = F.substring(ts.cast("string"), 1, 19)
    if pattern == TWENTY_FOUR_HOUR:
        return text
    if pattern == TWELVE_HOUR:
        hour12 = ((F.hour(ts) + F.lit(11)) % F.lit(12)) + F.lit(1)
        return F.concat(F.substring(text, 1, 11), F.lpad(hour12.cast("string"), 2, "0"),
                        F.substring(text, 14, 6))
    return F.date_format(ts, pattern)


def timestamp_to_text(df: DataFrame, columns: list[str], pattern: str) -> DataFrame:
    """Replace each named timestamp column by its text form, in place."""
    if not pattern:
        raise ValueError("a text pattern is required")
    return df.withColumns({c: timestamp_text(c, pattern) for c in columns})


def timestamp_to_date(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the time of day from each named column, in place."""
    return df.withColumns({c: F.col(c).cast("timestamp_ntz").cast("date") for c in columns})


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal of a Python datetime, independent of any time zone.

    ``F.lit`` of a naive datetime goes through the Python process's zone and the
    session zone; building the value from its text avoids both.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(col: Column | str) -> Column:
    """The start of a zoneless timestamp's clock hour, computed without any time zone.

    ``date_trunc`` goes through the session zone, which moves times inside a
    daylight-saving gap.
    """
    c = _col(col).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
