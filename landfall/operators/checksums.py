"""Find the differences between two tables by checksums of key ranges.

Each row is reduced to two numbers: where its key falls, and a hash of its values.  Rows are summed by key
range, first over few wide ranges; only ranges whose sums differ are split further.  Whole rows are
compared only in the narrow ranges that are left.  Sums don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import stage

SPLIT_BITS = 8  # a range that differs is cut into 256


def key_range(key: Column | str, bits: int) -> Column:
    """The range of a key if all keys are dealt to ``2 ** bits`` ranges by their hash."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def row_sums(rows: DataFrame, key: str) -> DataFrame:
    """``place`` (the hash of the key) and ``value`` (the hash of the whole row, nulls included) of each row."""
    nulls = [F.isnull(c) for c in rows.columns]  # the hash function passes over nulls
    return rows.select(F.xxhash64(key).alias("place"), F.xxhash64(*rows.columns, *nulls).alias("value"))


def differing_ranges(left: DataFrame, right: DataFrame, key: str, rows_per_range: int = 16) -> tuple[DataFrame, int]:
    """The key ranges in which two tables with the same columns differ, as ``range``, and the bits of a range.

    Repeated rows count as often as they occur.  Ranges are narrowed until they hold about ``rows_per_range`` rows.
    """
    spark = left.sparkSession
    both = stage(spark, row_sums(left, key).withColumn("side", F.lit(1)).union(row_sums(right, key).withColumn("side", F.lit(-1))), "row-sums")
    wanted = max(1, both.count() // (2 * rows_per_range)).bit_length()
    bits, found = 0, None
    while bits < wanted:
        rows = both
        if found is not None:
            rows = both.withColumn("range", F.shiftrightunsigned("place", 64 - bits)).join(found, "range", "left_semi")
        bits = min(wanted, bits + SPLIT_BITS)
        signed = F.col("value").cast("decimal(20,0)") * F.col("side")
        sums = (rows.groupBy(F.shiftrightunsigned("place", 64 - bits).alias("range"))
                .agg(F.sum("side").alias("rows"), F.sum(signed).alias("values")))
        found = stage(spark, sums.where("rows != 0 or values != 0").select("range"), "differing-ranges")
    return found, bits
