"""Text rules of the warehouse load, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the warehouse loader strips from
# both ends of a text value.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# The token the snapshot loader reads as null.
NULL_TOKEN = "NULL"


def trim_blank(col: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def load_rule(col: Column | str, token: str = NULL_TOKEN) -> Column:
    """Trim, then turn empty text and the exact null token into null ('null' stays)."""
    t = trim_blank(col)
    return F.when((t == F.lit("")) | (t == F.lit(token)), F.lit(None).cast("string")).otherwise(t)


def category_key(col: Column | str) -> Column:
    """Item category as grouped in reports: trimmed, upper-cased, blank or NULL as null."""
    u = F.upper(trim_blank(col))
    return F.when((u == F.lit("")) | (u == F.lit(NULL_TOKEN)), F.lit(None).cast("string")).otherwise(u)


def pointer_key(col: Column | str) -> Column:
    """A reference to another item number: trimmed; blank or exactly NULL means no reference."""
    return load_rule(col)
