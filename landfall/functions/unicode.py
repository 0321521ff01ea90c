"""Unicode normalisation, the one text step the JVM functions lack.

Runs as an Arrow-batched pandas UDF; everything around it stays in JVM
expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition of each value; null stays null."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def description_key(col: Column | str) -> Column:
    """Normal form of a description: NFC, lower case, white-space runs as one space, trimmed.

    Java's Unicode white-space class covers no-break spaces and line breaks.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(nfc(c)), r"(?U)\s+", " "))
