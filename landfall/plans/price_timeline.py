"""One valid price per item, price group and day, from a price list whose periods overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.tables import read_table

FIRST_DAY, NO_END = "DATE'0001-01-01'", "DATE'1753-01-01'"
ENDLESS = 2**31 - 1  # the day after a period without end
PRICES = ["unit_price", "unit_price_including_vat"]


def _levels(number: Column) -> Column:
    """0, 1, 2, ... up to the largest power of two within ``number``."""
    return F.sequence(F.lit(0), F.length(F.bin(number)) - 1)


def blocks_between(start: Column, stop: Column) -> Column:
    """The fewest blocks of 1, 2, 4, ... places, each at a multiple of its length, that fill ``start`` to before ``stop``."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), level)
        low, high = F.ceil(start / size).cast("int"), F.floor(stop / size).cast("int")
        return F.array(F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block"))),
                       F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block"))))

    return F.array_compact(F.flatten(F.transform(_levels(stop), at)))


def price_timeline(prices: DataFrame) -> DataFrame:
    """Each unbroken stretch of days on which one row of ``prices`` is the valid one.

    Of the rows that cover a day, the one that starts last is valid.  The days on which a period of an item
    begins or has ended are numbered.  Periods are cut into blocks of these numbers, and each block keeps only
    its last start; each numbered day then looks up the blocks around it.  So the rows of an item with very many
    periods are never brought together, and an item with few has few blocks.

    The joins are sort-merge joins by hint: the estimated size of a compressed price list is far below that of
    its blocks, which Spark would otherwise broadcast.
    """
    key, first = ["item_no", "price_group"], F.expr(FIRST_DAY)
    in_order = Window.partitionBy(*key).orderBy("day")
    starts = F.col("starting_date").cast("date")
    ends = F.when(F.col("ending_date").cast("date") != F.expr(NO_END), F.col("ending_date").cast("date"))
    periods = (prices.select(*key, F.date_diff(starts, first).alias("start"),
                             F.coalesce(F.date_diff(ends, first) + 1, F.lit(ENDLESS)).alias("stop"),
                             F.struct("starting_date", *PRICES).alias("price"))
               .where(F.col("start") < F.col("stop")))
    days = (periods.select(*key, F.explode(F.array("start", "stop")).alias("day")).distinct()
            .withColumn("place", F.row_number().over(in_order) - 1))

    def placed(day: str) -> DataFrame:
        return days.select(*key, F.col("day").alias(day), F.col("place").alias(f"{day}_place")).hint("merge")

    blocks = (periods.join(placed("start"), [*key, "start"]).join(placed("stop"), [*key, "stop"])
              .select(*key, "price", F.inline(blocks_between(F.col("start_place"), F.col("stop_place"))))
              .groupBy(*key, "level", "block").agg(F.max("price").alias("price")))
    last = F.count(F.lit(1)).over(Window.partitionBy(*key)) - 1
    around = F.transform(_levels(F.col("last")), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", F.col("place"), level).alias("block")))
    valid = (days.withColumn("last", last).select(*key, "day", F.inline(around))
             .join(blocks.hint("merge"), [*key, "level", "block"], "left")
             .groupBy(*key, "day").agg(F.max("price").alias("price")))

    changes = (valid.withColumn("before", F.lag("price").over(in_order)).where(~F.col("price").eqNullSafe(F.col("before")))
               .withColumn("next", F.lead("day").over(in_order)).where(F.col("price").isNotNull()))
    valid_to = F.when(F.col("next") < ENDLESS, F.date_add(first, F.col("next") - 1))
    return changes.select(*key, F.date_add(first, F.col("day")).alias("valid_from"), valid_to.alias("valid_to"),
                          F.col("price.starting_date").cast("date").alias("list_start"), *(F.col(f"price.{c}") for c in PRICES))


def price_list_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The valid price of every item and price group over time."""
    return price_timeline(read_table(spark, sf_dir, "price_list_source"))
