"""Which columns of the master tables refer to which other table, found from their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import load_rule
from landfall.session import stage
from landfall.tables import read_table

KEYED_TABLES = ["item_source", "vendor_source", "store_source", "customer_source", "item_category_source", "payment_method_source"]
MASTER_TABLES = [*KEYED_TABLES, "price_list_source", "item_variant_source", "staff_meal_source", "tender_type_source"]


def load_levels(references: set[tuple[str, str]], tables: list[str]) -> dict[str, int | None]:
    """In which order to load ``tables``: 0 for one that refers to no other, else one more than the greatest level
    it refers to; None for tables in a loop and all that depend on them."""
    needs = {table: {other for name, other in references if name == table and other != table} for table in tables}
    levels: dict[str, int | None] = {}
    while ready := [t for t in tables if t not in levels and needs[t] <= levels.keys()]:
        levels |= {t: max((levels[other] + 1 for other in needs[t]), default=0) for t in ready}
    return {table: levels.get(table) for table in tables}


def discover_references(tables: dict[str, DataFrame], keyed: list[str], least_percent: int = 80) -> DataFrame:
    """Text columns of ``tables`` of whose values at least ``least_percent`` occur in the first column of a ``keyed`` table.

    Every table is read once for its values, which are counted before they are shuffled, and all columns
    are looked up in all keys by one join.  Only the names of tables that refer to each other are collected.
    """
    spark = next(iter(tables.values())).sparkSession

    def values(name: str, df: DataFrame) -> DataFrame:
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), load_rule(df[c]).alias("value")) for c in texts))
        return df.select(F.lit(name).alias("table_name"), F.inline(cells)).where(F.col("value").isNotNull())

    counted = stage(spark, reduce(DataFrame.unionAll, (values(n, df) for n, df in tables.items() if any(
        isinstance(f.dataType, T.StringType) for f in df.schema.fields)))
        .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")), "column-values")
    keys = reduce(DataFrame.unionAll, (tables[name].select(F.lit(name).alias("ref_table"), F.lit(tables[name].columns[0]).alias("key_column"),
                                                           load_rule(tables[name][tables[name].columns[0]].cast("string")).alias("value"))
                                       for name in keyed)).where(F.col("value").isNotNull()).distinct()
    itself = (F.col("table_name") == F.col("ref_table")) & (F.col("column_name") == F.col("key_column"))
    matched = (counted.join(keys, "value").where(~itself).groupBy("table_name", "column_name", "ref_table")
               .agg(F.sum("n").alias("n_matched")))
    totals = counted.groupBy("table_name", "column_name").agg(F.sum("n").alias("n_values"))
    found = stage(spark, matched.join(totals, ["table_name", "column_name"])
                  .where(100 * F.col("n_matched") >= least_percent * F.col("n_values")), "references")
    pairs = {(r.table_name, r.ref_table) for r in found.select("table_name", "ref_table").distinct().collect()}
    levels = spark.createDataFrame(list(load_levels(pairs, list(tables)).items()), "table_name string, load_level int")
    return (found.join(F.broadcast(levels), "table_name")
            .select("table_name", "column_name", "ref_table", "n_values", "n_matched", "load_level"))


def master_reference_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """References between the master tables, with the order in which the tables must be loaded."""
    return discover_references({name: read_table(spark, sf_dir, name) for name in MASTER_TABLES}, KEYED_TABLES)
