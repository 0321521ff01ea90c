"""Learned and open-ended jobs: quality bar on held-out items, shape of the other outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.plans import learned


@pytest.mark.parametrize("job", [learned.item_category_classifier, learned.veg_flag_classifier])
def test_held_out_accuracy(spark, sf_small, job):
    out = job(spark, sf_small).cache()
    n_items = spark.read.parquet(f"{sf_small}/item_source.parquet").count()
    assert out.count() == n_items and out.where(F.col("predicted").isNull()).count() == 0
    held = out.where("held_out and label is not null")
    acc = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert out.where("held_out").select(F.substring("item_no", -1, 1).alias("d")).distinct().count() <= 2


def test_veg_probability_in_range(spark, sf_small):
    out = learned.veg_flag_classifier(spark, sf_small)
    bad = out.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull())
    assert bad.count() == 0
    assert out.where(((F.col("probability") >= 0.5) & (F.col("predicted") != 1))
                     | ((F.col("probability") < 0.5) & (F.col("predicted") != 0))).count() == 0
