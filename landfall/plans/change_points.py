"""Days on which the row counts of a load job changed for good, apart from their weekly pattern."""

from __future__ import annotations

from math import log1p

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.ledger import SUCCESS, ledger_current
from landfall.session import stage
from landfall.tables import read_table

SERIES = ["job_name", "source_schema"]
WEEK = 7


def daily_levels(runs: DataFrame) -> DataFrame:
    """Per job, unit and day: the logarithm of the last run's row count, without what its weekday usually adds.

    A weekday adds the median of its distance from the mean of the days around it, so a change of level
    does not pass for a weekly pattern.  ``smooth`` is the median of five days, which single odd days do not move.
    """
    days = (runs.groupBy(*SERIES, F.col("opened_at").cast("date").alias("day"))
            .agg(F.log1p(F.max_by("source_rows", F.struct("opened_at", "run_id"))).alias("size")))
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    around = Window.partitionBy(*SERIES).orderBy(number).rangeBetween(-3, 3)
    apart = days.withColumns({"weekday": F.weekday("day"), "apart": F.col("size") - F.avg("size").over(around)})
    usual = apart.groupBy(*SERIES, "weekday").agg(F.median("apart").alias("usual"))
    level = apart.join(usual, [*SERIES, "weekday"]).select(*SERIES, "day", (F.col("size") - F.col("usual")).alias("level"))
    near = F.sort_array(F.collect_list("level").over(in_order.rowsBetween(-2, 2)))
    return level.withColumns({"smooth": F.get(near, F.floor(F.size(near) / 2).cast("int")),
                              "step": F.abs(F.col("level") - F.lag("level").over(in_order))})


def change_points(runs: DataFrame, least_change: float = 0.05, threshold: float = 2.0) -> DataFrame:
    """Lasting changes of ``source_rows`` in ``runs`` (job_name, source_schema, run_id, opened_at, source_rows).

    The cumulative sum of a stretch of days, less its mean, is farthest from zero where its level changes.
    The stretch is cut there if that distance is above ``threshold`` standard errors, the level changes by at
    least ``least_change``, and a week or more remains on both sides.  All stretches of all jobs are cut at
    the same time, until none has a change left.  Series hold one row a day, however many runs there are.
    """
    spark, part = runs.sparkSession, [*SERIES, "since"]
    levels = stage(spark, daily_levels(runs).withColumn("since", F.min("day").over(Window.partitionBy(*SERIES))), "levels")
    # The median step between two days is 0.954 standard deviations for normal noise; below one percent it does not count.
    noise = levels.groupBy(*SERIES).agg(F.greatest(F.coalesce(F.median("step"), F.lit(0.0)) / 0.954, F.lit(0.01)).alias("noise"))
    while True:
        whole, so_far = Window.partitionBy(*part), Window.partitionBy(*part).orderBy("day")
        sums = levels.select(*part, "day", F.lead("day").over(so_far).alias("next"), F.row_number().over(so_far).alias("k"),
                             F.sum("smooth").over(so_far).alias("sum"), F.count("*").over(whole).alias("n"), F.sum("smooth").over(whole).alias("all"))
        distance = F.abs(F.col("sum") - F.col("k") * F.col("all") / F.col("n"))
        change = F.abs((F.col("all") - F.col("sum")) / (F.col("n") - F.col("k")) - F.col("sum") / F.col("k"))
        best = (sums.where((F.col("k") >= WEEK) & (F.col("n") - F.col("k") >= WEEK)).groupBy(*part)
                .agg(F.max(F.struct(distance.alias("distance"), change.alias("change"), "next", "n")).alias("best")))
        cuts = stage(spark, best.join(noise, SERIES).where(
            (F.col("best.distance") > threshold * F.col("noise") * F.sqrt("best.n")) & (F.col("best.change") >= log1p(least_change)))
            .select(*part, F.col("best.next").alias("cut")), "cuts")
        if cuts.isEmpty():
            break
        levels = stage(spark, levels.join(cuts, part, "left").withColumn(
            "since", F.when(F.col("day") >= F.col("cut"), F.col("cut")).otherwise(F.col("since"))).drop("cut"), "levels")
    in_order = Window.partitionBy(*SERIES).orderBy("since")
    stretches = levels.groupBy(*part).agg(F.median("level").alias("level"), F.count("*").alias("days"))
    before = F.lag("level").over(in_order)
    return (stretches.select(*SERIES, F.col("since").alias("changed_on"), F.round(F.expm1(before)).cast("long").alias("usual_rows_before"),
                             F.round(F.expm1("level")).cast("long").alias("usual_rows_after"),
                             F.exp(F.col("level") - before).alias("ratio"), F.col("days").alias("days_since"))
            .where(F.col("ratio").isNotNull()))


def row_count_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lasting changes in the row counts of successful runs, per job and business unit."""
    current = ledger_current(read_table(spark, sf_dir, "load_ledger"))
    return change_points(current.where((F.col("status") == SUCCESS) & F.col("source_rows").isNotNull()))
