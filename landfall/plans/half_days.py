"""Recover the half of the day that times on a 12-hour clock without a marker have lost.

Row versions rise with time.  Within one date and unit a half of the day is therefore possible only if the
times, put in the order of their row versions, never go back.  On a 12-hour clock they may go back once,
at noon: every time before that place is from the morning, every time behind it from the afternoon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.versions import with_neighbor
from landfall.session import stage

RECOVERED, UNDECIDED, CONTRADICTORY = "recovered", "undecided", "contradictory"


def recover_half_days(versions: DataFrame) -> DataFrame:
    """Add ``recovered_at`` and ``status`` to ``item_no``, ``row_version`` and ``modified_12h``.

    Versions with one date and the same first three bytes of ``row_version`` belong together.  ``recovered``:
    every possible choice of halves gives this time.  ``undecided``: both halves are possible.
    ``contradictory``: no choice is in order.  Versions that share a row version have no order among themselves.
    """
    day, clock = F.substring("modified_12h", 1, 10), F.substring("modified_12h", 12, 8)
    seconds = F.substring(clock, 1, 2).cast("int") % 12 * 3600 + F.substring(clock, 4, 2).cast("int") * 60 + F.substring(clock, 7, 2).cast("int")
    group = ["day", "unit"]
    rows = stage(versions.sparkSession, versions.select("item_no", "row_version", "modified_12h", day.alias("day"),
                                                        F.substring("row_version", 1, 3).alias("unit"), seconds.alias("at")), "half-days")
    steps = rows.groupBy(*group, "row_version").agg(F.min("at").alias("least"), F.max("at").alias("most"))
    for direction, carry, name in (("previous", "most", "before"), ("next", "least", "after")):
        steps = with_neighbor(steps, group, ["row_version"], [carry], F.substring("row_version", 1, 6), direction, name)
    steps = stage(versions.sparkSession, steps.select(*group, "row_version", F.col("before.most").alias("before"), F.col("after.least").alias("after"),
                                                      (F.col("before.most") > F.col("least")).alias("back"),
                                                      (F.col("after.least") < F.col("most")).alias("back_next")), "half-day-steps")
    known = rows.join(steps, [*group, "row_version"])
    # Where time goes back twice, the versions of one row version in between must fit one side or the other each.
    stuck = (F.col("at") < F.col("before")) & (F.col("at") > F.col("after"))
    backs = (steps.where("back").groupBy(*group)
             .agg(F.count("*").alias("backs"), F.min("row_version").alias("noon"), F.max(F.coalesce("back_next", F.lit(False))).alias("twice")))
    blocked = known.where(stuck).select(*group).distinct().withColumn("blocked", F.lit(True))
    found = known.join(backs, group, "left").join(blocked, group, "left")

    earlier, here = F.col("row_version") < F.col("noon"), F.col("row_version") == F.col("noon")
    once = F.col("backs") == 1
    morning = earlier | (here & (F.col("at") >= F.col("before")))
    afternoon = (F.when(once, ~earlier | (F.coalesce("back_next", F.lit(False)) & (F.col("at") <= F.col("after"))))
                 .otherwise(~earlier & (~here | (F.col("at") <= F.col("after")))))
    status = (F.when(F.col("backs").isNull(), UNDECIDED)
              .when(F.col("blocked") | (F.col("backs") > 2) | ((F.col("backs") == 2) & ~F.col("twice")), CONTRADICTORY)
              .when(morning & afternoon, UNDECIDED).otherwise(RECOVERED))
    second = F.col("at") + F.when(morning, 0).otherwise(43_200)
    time = F.concat_ws(":", *(F.lpad((part).cast("int").cast("string"), 2, "0") for part in (second / 3600, second % 3600 / 60, second % 60)))
    return (found.withColumn("status", status)
            .withColumn("recovered_at", F.when(F.col("status") == RECOVERED, F.concat_ws(" ", "day", time).cast("timestamp_ntz")))
            .select("item_no", "row_version", "modified_12h", "recovered_at", "status"))
