"""Match the columns of a renamed and reordered export to those of a known table by their values.

1. A column that identifies rows on both sides is found by the share of values that both have.
2. Rows are paired by it, and every two columns are compared on a sample of the pairs.
3. Columns are matched by how much more often they agree than they would by chance (Cohen's kappa).  A
   column with two candidates that are about as good stays unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import stage

LEAST, MARGIN = 0.4, 0.05  # agreement beyond chance of a match, and its lead over any other candidate


def _cells(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row for each value: ``row``, ``column`` (its place in ``names``) and ``value`` (a hash, null as its own value)."""
    cells = F.array(*(F.struct(F.lit(k).alias("column"), F.coalesce(F.xxhash64(F.col(f"`{c}`").cast("string"), F.isnull(f"`{c}`")), F.lit(0)).alias("value"))
                      for k, c in enumerate(names)))
    return rows.select("row", F.inline(cells))


def identifying_columns(left: DataFrame, right: DataFrame, sample: int) -> tuple[str, str] | None:
    """The pair of columns, each nearly without repeats, that have the most values in common; None if no pair has half."""
    keys, chosen = [], []
    for df in (left, right):
        cells, total = _cells(df.withColumn("row", F.lit(0)), df.columns), df.count()
        distinct = cells.groupBy("column").agg(F.approx_count_distinct("value", 0.02).alias("n")).collect()
        keys.append({r["column"]: r["n"] for r in distinct if r["n"] > 0.85 * total})
        every = max(1, left.count() // sample)
        chosen.append(cells.where(F.col("column").isin(list(keys[-1])) & (F.pmod("value", F.lit(every)) == 0)).distinct())
    sizes = {r["column"]: r["count"] for r in chosen[0].groupBy("column").count().collect()}
    common = chosen[0].alias("a").join(chosen[1].alias("b"), "value").groupBy("a.column", F.col("b.column").alias("other")).count().collect()
    best = max(((r["count"] / sizes[r["column"]] >= 0.5, keys[0][r["column"]], r["count"], r["column"], r["other"]) for r in common), default=(False,))
    return (left.columns[best[3]], right.columns[best[4]]) if best[0] else None


def agreement(left: DataFrame, right: DataFrame, keys: tuple[str, str], sample: int) -> dict[tuple[int, int], float]:
    """Agreement beyond chance of every two columns over about ``sample`` rows that the keys pair."""
    spark, every = left.sparkSession, max(1, left.count() // sample)
    sides = []
    for df, key in zip((left, right), keys):
        row = F.xxhash64(F.col(f"`{key}`").cast("string"))
        sides.append(df.withColumn("row", row).where(F.pmod("row", F.lit(every)) == 0).dropDuplicates(["row"]))
    shared = sides[0].select("row").join(sides[1].select("row"), "row")
    a, b = (stage(spark, _cells(side.join(shared, "row", "left_semi"), df.columns), "cells") for side, df in zip(sides, (left, right)))
    b = b.withColumnRenamed("column", "other")
    total = a.select("row").distinct().count()
    same = {(r["column"], r["other"]): r["n"] / total for r in a.join(b, ["row", "value"]).groupBy("column", "other").agg(F.count("*").alias("n")).collect()}
    shares = [side.groupBy(name, "value").agg((F.count("*") / total).alias(f"p_{name}")) for side, name in ((a, "column"), (b, "other"))]
    chance = shares[0].join(shares[1], "value").groupBy("column", "other").agg(F.sum(F.col("p_column") * F.col("p_other")).alias("p")).collect()
    by_chance = {(r["column"], r["other"]): r["p"] for r in chance}
    return {pair: (p - by_chance[pair]) / (1 - by_chance[pair]) for pair, p in same.items() if by_chance[pair] < 1 - 1e-9}


def assign(score: dict[tuple[int, int], float]) -> dict[int, int]:
    """One-to-one matches, the surest first; each must lead all other open candidates of both its columns."""
    found: dict[int, int] = {}
    open_ = {pair: s for pair, s in score.items() if s >= LEAST}
    while True:
        sure = [(a, b) for (a, b), s in open_.items()
                if all(s - t >= MARGIN for (c, d), t in open_.items() if (c == a) != (d == b))]
        if not sure:
            return found
        found |= dict(sure)
        open_ = {(a, b): s for (a, b), s in open_.items() if a not in found and b not in found.values()}


def match_columns(export: DataFrame, known: DataFrame, sample: int = 4_000) -> DataFrame:
    """``new_column`` and ``target_column``: which column of ``known`` each column of ``export`` is, null if that isn't sure.

    Names and positions play no part.  Columns that hold a single value can't be told apart and stay unmatched.
    """
    spark = export.sparkSession
    keys = identifying_columns(export, known, sample)
    found = assign(agreement(export, known, keys, sample)) if keys else {}
    return spark.createDataFrame([(c, known.columns[found[k]] if k in found else None) for k, c in enumerate(export.columns)],
                                 "new_column string, target_column string")
