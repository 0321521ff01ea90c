"""Source-to-target reconciliation: counts per group and stored forms per item."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.temporal import timestamp_text
from landfall.functions.text import load_rule


def source_row_count(df: DataFrame) -> DataFrame:
    """Rows of an extract, duplicates included: one partial count per task, one final sum."""
    return df.agg(F.count(F.lit(1)).alias("source_rows"))


def reconcile_counts(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source and target row counts side by side per key, with difference and match flag.

    Both sides are partially counted and meet in one aggregation, so a null key is
    a group of its own and a group missing on one side counts 0 there.
    """
    s = source.select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return (s.unionByName(t).groupBy(*keys)
            .agg(F.sum("_s").cast("long").alias("source_rows"), F.sum("_t").cast("long").alias("target_rows"))
            .withColumn("row_diff", F.col("source_rows") - F.col("target_rows"))
            .withColumn("is_match", F.col("row_diff") == 0))


def stored_form(col: Column, dtype: T.DataType, spec) -> Column:
    """The value an earlier load kept for a source column.

    ``to_text`` columns as text in the spec's pattern (fractions dropped), ``to_date``
    columns as dates, binary as lower-case hex, text through the load rule; other
    values unchanged.
    """
    if spec.conversion == "to_text":
        return timestamp_text(col, spec.pattern)
    if spec.conversion == "to_date":
        return col.cast("timestamp_ntz").cast("date")
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, T.StringType):
        return load_rule(col)
    return col


def item_differences(source: DataFrame, target: DataFrame, specs: list, key: str = "item_no") -> DataFrame:
    """Per key in either table: presence on each side, target copies and per-column differences.

    Every target row meets the source row of its key, in its stored form, and sets one bit for each
    column that differs, nulls equal to nulls.  The bits of a key's copies are then combined, so the
    aggregation carries no column values.  The key is unique in the source.  Returns ``key, in_source,
    target_copies, diff`` where ``diff`` is a struct of one boolean per compared column (spec order).
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    columns = [s.target_column for s in sorted(specs, key=lambda s: s.position) if s.target_column != key]
    by_name = {s.target_column: s for s in specs}
    src = source.select(F.col(key).alias("_s"), F.lit(True).alias("_in_source"),
                        *[stored_form(F.col(c), types[c], by_name[c]).alias(f"s_{c}") for c in columns])
    tgt = target.select(F.col(key).alias("_t"), F.lit(True).alias("_in_target"), *[F.col(c).alias(f"t_{c}") for c in columns])
    both = F.col("_in_source") & F.col("_in_target")
    words = [columns[k:k + 63] for k in range(0, len(columns), 63)]  # bits that fit into one long

    def bits(names: list[str]) -> Column:
        set_bits = [F.when(F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(0)).otherwise(F.lit(1 << k)).cast("long")
                    for k, c in enumerate(names)]
        return F.when(both, reduce(Column.bitwiseOR, set_bits)).otherwise(F.lit(0).cast("long"))

    marked = src.join(tgt, F.col("_s") == F.col("_t"), "full_outer").select(
        F.coalesce("_s", "_t").alias(key), F.coalesce("_in_source", F.lit(False)).alias("in_source"), "_in_target",
        *[bits(names).alias(f"_bits{w}") for w, names in enumerate(words)])
    found = marked.groupBy(key, "in_source").agg(F.count("_in_target").alias("target_copies"),
                                                 *[F.bit_or(f"_bits{w}").alias(f"_bits{w}") for w in range(len(words))])
    return found.select(key, "in_source", "target_copies", F.struct(*[
        (F.col(f"_bits{w}").bitwiseAND(F.lit(1 << k)) != 0).alias(c) for w, names in enumerate(words)
        for k, c in enumerate(names)]).alias("diff"))


def row_diff_status(diffs: DataFrame, columns: list[str]) -> DataFrame:
    """Status per key: missing_in_target, extra_in_target, differs or same, with differing columns."""
    listed = F.filter(F.array(*[F.when(F.col(f"diff.{c}"), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    status = (F.when(F.col("target_copies") == 0, F.lit("missing_in_target"))
              .when(~F.col("in_source"), F.lit("extra_in_target"))
              .when(F.size(listed) > 0, F.lit("differs"))
              .otherwise(F.lit("same")))
    return diffs.select("item_no", status.alias("status"),
                        F.when(status == "differs", listed).otherwise(F.array().cast("array<string>"))
                        .alias("differing_columns"), "target_copies")
