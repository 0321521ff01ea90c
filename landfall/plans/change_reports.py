"""Reports over captured item versions (``item_changes``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.temporal import ntz_literal
from landfall.operators.ledger import seconds_between
from landfall.operators.versions import (VERSION_KEY, VERSION_ORDER, capture_versions, day_bucket,
                                         is_busy_item, latest_per_item, with_neighbor)
from landfall.tables import read_table

DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 1, 30, 0)


def _versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return capture_versions(read_table(spark, sf_dir, "item_changes"))


def latest_item_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current state of every changed item, ignoring repeated and doubled captures."""
    return latest_per_item(_versions(spark, sf_dir),
                           ["row_version", "description", "unit_price", "blocked", "item_category_code",
                            "last_datetime_modified"])


PRICE_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


def item_price_as_of(spark: SparkSession, sf_dir: str, as_of: dt.datetime = PRICE_AS_OF) -> DataFrame:
    """Unit price of every item as of a time, by when its versions were modified, not captured.

    Versions are reduced first, so an item with very many of them is spread over all tasks.
    """
    values = F.min_by(F.struct("last_datetime_modified", "unit_price"), "entry_no")
    versions = read_table(spark, sf_dir, "item_changes").groupBy("item_no", "row_version").agg(values.alias("v"))
    order = F.struct("v.last_datetime_modified", "row_version", "v.unit_price")
    return (versions.where(F.col("v.last_datetime_modified") <= ntz_literal(as_of)).groupBy("item_no").agg(F.max(order).alias("m"))
            .select("item_no", "m.row_version", F.col("m.last_datetime_modified").alias("valid_from"), "m.unit_price"))


def change_capture_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per item version, with when and by which run it was first captured."""
    return _versions(spark, sf_dir).select(
        "item_no", "row_version", F.col("last_datetime_modified").alias("modified_at"),
        "first_captured_at", "first_run_stamp", "captures", "entries")


def late_captures(spark: SparkSession, sf_dir: str, max_delay_hours: int = 168) -> DataFrame:
    """Versions first captured more than a week after modification."""
    delay = seconds_between(F.col("last_datetime_modified"), F.col("first_captured_at")) / F.lit(3600.0)
    return (_versions(spark, sf_dir)
            .select("item_no", "row_version", F.col("last_datetime_modified").alias("modified_at"),
                    "first_captured_at", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(max_delay_hours))))


def item_scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history: each version with the interval in which it was current."""
    hist = with_neighbor(_versions(spark, sf_dir), ["item_no"], VERSION_ORDER, ["last_datetime_modified"],
                         day_bucket(), direction="next", name="following",
                         cut=is_busy_item(read_table(spark, sf_dir, "item_changes")))
    return hist.select("item_no", "row_version", F.col("last_datetime_modified").alias("valid_from"),
                       F.col("following.last_datetime_modified").alias("valid_to"),
                       F.col("following").isNull().alias("is_current"),
                       "description", "unit_price", "blocked")


def price_changes(versions: DataFrame, cut: Column | None = None) -> DataFrame:
    """Versions whose unit price differs from the item's previous version (null-safe).

    ``cut`` tells which items have too many versions for one task; by default any may.
    """
    hist = with_neighbor(versions, ["item_no"], VERSION_ORDER, ["unit_price"], day_bucket(),
                         direction="previous", name="before", cut=cut)
    return (hist.where(F.col("before").isNotNull()
                       & ~F.col("unit_price").eqNullSafe(F.col("before.unit_price")))
            .select("item_no", "row_version", F.col("last_datetime_modified").alias("changed_at"),
                    F.col("before.unit_price").alias("old_price"), F.col("unit_price").alias("new_price"),
                    F.col("last_modified_by_user").alias("changed_by")))


def price_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of an item's unit price between consecutive versions, with who made it."""
    return price_changes(_versions(spark, sf_dir), cut=is_busy_item(read_table(spark, sf_dir, "item_changes")))


def daily_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price changes and re-priced items per day."""
    return (price_changes(_versions(spark, sf_dir), cut=is_busy_item(read_table(spark, sf_dir, "item_changes")))
            .groupBy(F.to_date("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("price_changes"), F.count_distinct("item_no").alias("items_changed")))


def changes_by_user_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions and items changed per user and day of modification."""
    return (_versions(spark, sf_dir)
            .groupBy(F.col("last_modified_by_user").alias("user"), F.to_date("last_datetime_modified").alias("day"))
            .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("item_no").alias("items")))


def capture_run_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days without a capture run between the first and the last one, with the gap length.

    The window runs over distinct capture days only, a set bounded by the calendar.
    """
    days = (read_table(spark, sf_dir, "item_changes")
            .select(F.to_date(F.substring("run_stamp", 1, 8), "yyyyMMdd").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    nxt = F.lead("day").over(Window.orderBy("day"))
    pairs = days.select("day", nxt.alias("next_day")).where(F.datediff("next_day", "day") > 1)
    return pairs.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("gap_days"))


def item_seven_day_extract(spark: SparkSession, sf_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                           days: int = 7) -> DataFrame:
    """Current state of every item modified in the seven days before a run, as captured by then."""
    cols = ["description", "unit_price", "unit_price_including_vat", "unit_cost", "blocked",
            "item_category_code", "vendor_no", "veg", "last_date_modified"]
    run_col = ntz_literal(run_time)
    first_day = F.lit((run_time - dt.timedelta(days=days)).date())
    latest = (read_table(spark, sf_dir, "item_changes").where(F.col("captured_at") <= run_col)
              .groupBy("item_no")
              .agg(F.max(F.struct("last_datetime_modified", "row_version", "entry_no", *cols)).alias("v")))
    return (latest.select("item_no", *[F.col(f"v.{c}").alias(c) for c in cols])
            .withColumn("last_date_modified", F.to_date("last_date_modified"))
            .where(F.col("last_date_modified") >= first_day))


def approx_distinct_items_per_run(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct items per capture run (one sketch per run)."""
    return (read_table(spark, sf_dir, "item_changes").groupBy("run_stamp")
            .agg(F.approx_count_distinct("item_no", rsd).alias("approx_items")))


def approx_top_changed_items(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k most frequently changed items with their version counts (a top-k report).

    Versions are counted exactly per item after the version shuffle; the count
    table has one row per item, and only its top k reach the driver.
    """
    per_item = (read_table(spark, sf_dir, "item_changes").select(*VERSION_KEY).distinct()
                .groupBy("item_no").agg(F.count(F.lit(1)).alias("approx_versions")))
    return per_item.orderBy(F.desc("approx_versions"), "item_no").limit(k)


# Reference SQL (DuckDB) of the version reports; the tests compare each report with it.

VERSIONS_SQL = """
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_no, row_version ORDER BY entry_no) AS rn FROM item_changes)
  WHERE rn = 1),
captures AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT item_no, row_version, captured_at AS first_captured_at, run_stamp AS first_run_stamp,
           row_number() OVER (PARTITION BY item_no, row_version ORDER BY captured_at, entry_no) AS rn
    FROM item_changes)
  WHERE rn = 1),
counts AS (
  SELECT item_no, row_version, count(*) AS captures, count(DISTINCT entry_no) AS entries
  FROM item_changes GROUP BY ALL)
SELECT f.*, c.first_captured_at, c.first_run_stamp, n.captures, n.entries
FROM firsts f JOIN captures c USING (item_no, row_version) JOIN counts n USING (item_no, row_version)
"""


def _on_versions(select: str) -> str:
    return f"WITH versions AS ({VERSIONS_SQL})\n{select}"


LATEST_VERSION_SQL = _on_versions("""
SELECT item_no, row_version, description, unit_price, blocked, item_category_code, last_datetime_modified,
       versions, captures_all::BIGINT AS captures
FROM (SELECT *, row_number() OVER (PARTITION BY item_no ORDER BY last_datetime_modified DESC, row_version DESC)
                  AS rn,
             count(*) OVER (PARTITION BY item_no) AS versions,
             sum(captures) OVER (PARTITION BY item_no) AS captures_all
      FROM versions)
WHERE rn = 1""")

CAPTURE_DEDUP_SQL = _on_versions("""
SELECT item_no, row_version, last_datetime_modified AS modified_at, first_captured_at, first_run_stamp,
       captures, entries
FROM versions""")

LATE_CAPTURES_SQL = _on_versions("""
SELECT item_no, row_version, last_datetime_modified AS modified_at, first_captured_at,
       (epoch_us(first_captured_at) - epoch_us(last_datetime_modified)) / 3600000000.0 AS delay_hours
FROM versions
WHERE (epoch_us(first_captured_at) - epoch_us(last_datetime_modified)) / 3600000000.0 > 168""")

SCD2_HISTORY_SQL = _on_versions("""
SELECT item_no, row_version, last_datetime_modified AS valid_from,
       lead(last_datetime_modified) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY item_no) AS is_current,
       description, unit_price, blocked
FROM versions
WINDOW w AS (PARTITION BY item_no ORDER BY last_datetime_modified, row_version)""")

PRICE_CHANGES_SQL = _on_versions("""
SELECT item_no, row_version, last_datetime_modified AS changed_at, old_price, unit_price AS new_price,
       last_modified_by_user AS changed_by
FROM (SELECT *, lag(unit_price) OVER w AS old_price, row_number() OVER w AS n
      FROM versions WINDOW w AS (PARTITION BY item_no ORDER BY last_datetime_modified, row_version))
WHERE n > 1 AND unit_price IS DISTINCT FROM old_price""")

DAILY_PRICE_CHANGES_SQL = f"""
WITH changes AS ({PRICE_CHANGES_SQL})
SELECT CAST(changed_at AS DATE) AS day, count(*) AS price_changes, count(DISTINCT item_no) AS items_changed
FROM changes GROUP BY ALL
"""

USER_DAILY_SQL = _on_versions("""
SELECT last_modified_by_user AS "user", CAST(last_datetime_modified AS DATE) AS day, count(*) AS versions,
       count(DISTINCT item_no) AS items
FROM versions GROUP BY ALL""")

CAPTURE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT strptime(substr(run_stamp, 1, 8), '%Y%m%d')::DATE AS day FROM item_changes),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days),
missing AS (SELECT day FROM span WHERE day NOT IN (SELECT day FROM days)),
islands AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS island FROM missing)
SELECT day, CAST(count(*) OVER (PARTITION BY island) AS INTEGER) AS gap_days FROM islands
"""

SEVEN_DAY_EXTRACT_SQL = """
SELECT item_no, description, unit_price, unit_price_including_vat, unit_cost, blocked, item_category_code,
       vendor_no, veg, CAST(last_date_modified AS DATE) AS last_date_modified
FROM (SELECT *, row_number() OVER (PARTITION BY item_no
                                   ORDER BY last_datetime_modified DESC, row_version DESC, entry_no DESC) AS rn
      FROM item_changes WHERE captured_at <= TIMESTAMP '2026-07-01 01:30:00')
WHERE rn = 1 AND CAST(last_date_modified AS DATE) >= DATE '2026-06-24'
"""

TOP_CHANGED_ITEMS_SQL = """
SELECT item_no, count(*) AS approx_versions
FROM (SELECT DISTINCT item_no, row_version FROM item_changes)
GROUP BY item_no
ORDER BY approx_versions DESC, item_no
LIMIT 10
"""

PRICE_AS_OF_SQL = """
WITH versions AS (SELECT * FROM item_changes QUALIFY row_number() OVER (PARTITION BY item_no, row_version ORDER BY entry_no) = 1)
SELECT item_no, row_version, last_datetime_modified AS valid_from, unit_price FROM versions
WHERE last_datetime_modified <= TIMESTAMP '2026-04-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY last_datetime_modified DESC, row_version DESC) = 1
"""
