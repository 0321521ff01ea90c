"""Item versions from captured change rows.

A capture run delivers one row per changed item version; overlapping capture
windows repeat a version under later stamps and doubled deliveries repeat whole
rows.  A *version* is a distinct ``(item_no, row_version)`` pair; its values are
those of its row with the least ``entry_no``.  Versions of an item are ordered by
``last_datetime_modified``, then ``row_version`` as unsigned bytes (Spark's
binary order).

One item may hold a large share of all rows (a charge re-priced all day long),
so nothing here puts all rows of an item into one task: de-duplication groups
by the version key, "latest per item" is a partially aggregated ``max`` of a
struct, and neighbours in version order are found within day buckets where an
item has very many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["description", "unit_price", "unit_price_including_vat", "unit_cost", "blocked",
                 "item_category_code", "vendor_no", "veg", "last_datetime_modified",
                 "last_date_modified", "last_modified_by_user"]
VERSION_KEY = ["item_no", "row_version"]
VERSION_ORDER = ["last_datetime_modified", "row_version"]


def capture_versions(changes: DataFrame) -> DataFrame:
    """One row per version: its values, first capture, and how often it was captured.

    Columns: item_no, row_version, entry_no (least), the value columns,
    first_captured_at, first_run_stamp (stamp of that capture, ties by least
    entry_no), captures (rows) and entries (distinct entry_no).

    The rows are shuffled once, by version.  Each column is picked on its own, so that
    only the columns a report uses are read and shuffled.
    """
    versions = changes.repartition(*VERSION_KEY).groupBy(*VERSION_KEY).agg(
        F.min(F.struct("entry_no"))["entry_no"].alias("entry_no"),
        *[F.min(F.struct("entry_no", c))[c].alias(c) for c in VALUE_COLUMNS],
        F.min(F.struct("captured_at", "entry_no", "run_stamp")).alias("capture"),
        F.count(F.lit(1)).alias("captures"),
        (F.count_distinct("entry_no") + F.max(F.col("entry_no").isNull().cast("long"))).alias("entries"))
    return versions.select(
        *VERSION_KEY, "entry_no", *VALUE_COLUMNS,
        F.col("capture.captured_at").alias("first_captured_at"),
        F.col("capture.run_stamp").alias("first_run_stamp"),
        "captures", "entries")


def latest_per_item(versions: DataFrame, columns: list[str]) -> DataFrame:
    """The last version of every item in version order, with version and capture counts."""
    last = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c).alias(f"v_{c}") for c in columns]))
    return (versions.groupBy("item_no")
            .agg(last.alias("last"), F.count(F.lit(1)).alias("versions"),
                 F.sum("captures").cast("long").alias("captures"))
            .select("item_no", *[F.col(f"last.v_{c}").alias(c) for c in columns], "versions", "captures"))


def is_busy_item(changes: DataFrame, least: int = 10_000) -> Column:
    """Whether ``item_no`` has so many rows in ``changes`` that they should not share one task.

    Counts the rows per item and names the busiest items with more than ``least`` rows, at most one
    per shuffle partition.  Any other item has no more rows than that or than an average partition.
    """
    partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busiest = (changes.groupBy("item_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least)
               .orderBy(F.desc("n"), "item_no").limit(partitions))
    return F.col("item_no").isin([r.item_no for r in busiest.collect()])


def with_neighbor(df: DataFrame, key: list[str], order: list[str], carry: list[str], bucket: Column,
                  direction: str = "previous", name: str = "neighbor", cut: Column | None = None) -> DataFrame:
    """Add ``name``: a struct of ``carry`` from the previous (or next) row of the same key.

    Rows are cut into buckets (``bucket`` must not decrease along ``order``, e.g.
    the day of the first order column).  Neighbours inside a bucket come from a
    window over ``key + bucket``; the first (last) row of a bucket takes the last
    (first) row of the nearest earlier (later) bucket, from a per-bucket summary
    with one row per bucket.

    ``cut`` is a condition on the key: only keys that meet it are cut, by default all.  Any other key
    is one bucket and needs no summary, which saves most of the work where buckets hold few rows.
    Rows without a key or bucket are left out.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    step = F.lag if direction == "previous" else F.lead
    edge = F.max if direction == "previous" else F.min
    payload = F.struct(*[F.col(c) for c in carry])
    cut = F.lit(True) if cut is None else cut
    rows = df.withColumn("_bucket", bucket)
    for c in [*key, "_bucket"]:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("_bucket", F.when(cut, F.col("_bucket")))

    in_bucket = Window.partitionBy(*key, "_bucket").orderBy(*order)
    inner = rows.withColumn("_inner", step(payload).over(in_bucket))

    per_key = Window.partitionBy(*key).orderBy("_bucket")
    summary = (rows.where(cut).groupBy(*key, "_bucket")
               .agg(edge(F.struct(*[F.col(c) for c in order], payload.alias("p"))).alias("_edge"))
               .withColumn("_outer", step(F.col("_edge.p")).over(per_key))
               .drop("_edge"))
    return (inner.join(summary, [*key, "_bucket"], "left")
            .withColumn(name, F.coalesce("_inner", "_outer"))
            .drop("_inner", "_outer", "_bucket"))


def day_bucket(col: str = "last_datetime_modified") -> Column:
    """Default bucket of the version history: the calendar day of modification."""
    return F.to_date(F.col(col))
