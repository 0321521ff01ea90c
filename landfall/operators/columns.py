"""Projection operators of the extract and the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.temporal import TWENTY_FOUR_HOUR, timestamp_text
from landfall.functions.text import load_rule


def project_columns(df: DataFrame, specs: list, to_text_pattern: str | None = TWENTY_FOUR_HOUR) -> DataFrame:
    """One ``select`` of the extract: columns in spec order, converted and named.

    ``specs`` rows carry ``position``, ``source_column`` (the name read),
    ``target_column`` (the name written), ``conversion`` (``none``, ``to_text``,
    ``to_date``) and ``pattern``.  ``to_text_pattern`` overrides the spec's
    pattern (the 24-hour clock by default); ``None`` keeps each spec's own.
    """
    cols = []
    for spec in sorted(specs, key=lambda s: s.position):
        c = F.col(f"`{spec.source_column}`")
        if spec.conversion == "to_text":
            c = timestamp_text(c, to_text_pattern or spec.pattern)
        elif spec.conversion == "to_date":
            c = c.cast("timestamp_ntz").cast("date")
        cols.append(c.alias(spec.target_column))
    return df.select(*cols)


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the n-th field to the n-th column of ``schema`` and cast it to that type.

    A different number of columns is an error; casts are ANSI, so a value that
    does not convert fails the job instead of turning into null, whatever the
    session's ANSI setting.
    """
    from landfall.sources.delimited import checked_cast

    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    renamed = df.toDF(*schema.names)
    types = {f.name: f.dataType for f in renamed.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if types[f.name] == f.dataType:
            cols.append(c.alias(f.name))
        elif isinstance(types[f.name], T.StringType):
            cols.append(checked_cast(c, f.dataType, f.name).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return renamed.select(*cols)


def normalize_nulls(df: DataFrame, token: str = "NULL") -> DataFrame:
    """Trim every text column and turn empty text and ``token`` into null."""
    return df.select(*[load_rule(F.col(f"`{f.name}`"), token).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])
