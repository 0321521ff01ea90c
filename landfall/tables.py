"""Reading the item-master tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def item_columns(spark: SparkSession, base_dir: str, job_name: str = "item_full_load") -> list:
    """The ordered column specifications of one load job, as a list of Rows.

    ``column_specs`` holds one row per exported column (49 for the item job), so
    collecting it is bounded by the width of the table, not by its size.
    """
    specs = (read_table(spark, base_dir, "column_specs")
             .where(F.col("job_name") == F.lit(job_name))
             .dropDuplicates(["position"])
             .orderBy("position"))
    return specs.collect()
