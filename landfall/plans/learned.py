"""Learned jobs: item category and vegetarian flag from descriptions and attributes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import trim_blank
from landfall.operators.classify import item_text, train_and_predict
from landfall.session import run_folder
from landfall.tables import read_table

log = logging.getLogger(__name__)

# The ten item categories of the chain's item master.
CATEGORIES = ["CHICKEN", "BURGER", "WRAP", "SIDES", "BEV", "DESSERT", "SAUCE", "RAWMAT", "PACKAGING", "COMBO"]


def _report(spark: SparkSession, name: str, accuracy: float | None) -> None:
    """Keep the held-out accuracy of a run next to its output, and log it."""
    log.info("%s held-out accuracy %s", name, accuracy)
    path = f"{run_folder(spark, name)}/metrics"
    spark.createDataFrame([(name, accuracy)], "job string, held_out_accuracy double").coalesce(1).write.json(path)


def item_category_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn item categories and fill in every item's category, missing ones included."""
    items = read_table(spark, sf_dir, "item_source")
    code = F.upper(trim_blank("item_category_code"))
    label = F.when(code.isin(*CATEGORIES), code)
    out, _labels, acc = train_and_predict(items, label, item_text())
    _report(spark, "item_category_classifier", acc)
    return out.select("item_no", F.col("label_text").alias("label"), "held_out",
                      F.col("predicted_text").alias("predicted"))


def veg_flag_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the vegetarian flag from descriptions and predict it for every item."""
    items = read_table(spark, sf_dir, "item_source")
    label = F.when(F.col("veg").isin(0, 1), F.col("veg").cast("string"))
    text = item_text(("item_category_code", "product_group_code", "inventory_posting_group"))
    out, labels, acc = train_and_predict(items, label, text)
    _report(spark, "veg_flag_classifier", acc)
    one = labels.index("1") if "1" in labels else None
    prob_one = F.element_at("probs", F.lit(one + 1)) if one is not None else F.lit(0.0)
    return out.select("item_no", F.col("label_text").cast("smallint").alias("label"), "held_out",
                      F.col("predicted_text").cast("smallint").alias("predicted"),
                      prob_one.cast("double").alias("probability"))
