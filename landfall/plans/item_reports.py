"""Reports over the source item table (``item_source``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.temporal import TWELVE_HOUR, TWENTY_FOUR_HOUR, ntz_literal, timestamp_text
from landfall.functions.text import category_key, trim_blank
from landfall.functions.unicode import description_key
from landfall.tables import read_table

BLANK_DATE = dt.datetime(1753, 1, 1)
DEFAULT_ON_DATE = dt.date(2026, 7, 1)


def _items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "item_source")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _rows_from_wide(wide: DataFrame, names: list[str], fields: list[str],
                    shared: dict[str, str] | None = None) -> DataFrame:
    """Turn a one-row frame of ``<column>__<field>`` values into one row per column.

    ``shared`` maps output names to columns of ``wide`` repeated on every row.
    """
    shared = shared or {}
    rows = F.array(*[F.struct(F.lit(n).alias("column"), *[F.col(c).alias(a) for a, c in shared.items()],
                              *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names])
    return wide.select(F.inline(rows))


def category_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Item count, blocked items and price range per category (case and padding ignored)."""
    return (_items(spark, sf_dir).groupBy(category_key("item_category_code").alias("category"))
            .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("blocked") == 1).alias("blocked_items"),
                 F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                 F.avg("unit_price").cast("double").alias("avg_price")))


def approx_price_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price per category.

    Quantile sketches are merged per category (partial aggregation, bounded
    memory per group); each result is a price of that category whose rank is
    within ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return (_items(spark, sf_dir).where(F.col("unit_price").isNotNull())
            .groupBy(category_key("item_category_code").alias("category"))
            .agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def vendor_item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items, blocked items and categories per vendor."""
    vendor = trim_blank("vendor_no")
    return (_items(spark, sf_dir).where(vendor != F.lit(""))
            .groupBy(vendor.alias("vendor"))
            .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("blocked") == 1).alias("blocked_items"),
                 F.count_distinct(category_key("item_category_code")).alias("categories")))


def price_vat_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose price including VAT contradicts their price and VAT flag."""
    price, incl, flag = F.col("unit_price"), F.col("unit_price_including_vat"), F.col("price_includes_vat")
    wrong = ((flag == 1) & (incl != price)) | ((flag == 0) & (incl < price))
    return (_items(spark, sf_dir).where((price > 0) & incl.isNotNull() & wrong)
            .select("item_no", "unit_price", incl.alias("price_incl_vat"), "price_includes_vat"))


def lifecycle_active_items(spark: SparkSession, sf_dir: str, on_date: dt.date = DEFAULT_ON_DATE) -> DataFrame:
    """Items sellable on a day: inside their lifecycle and blocked for neither use."""
    day = F.lit(on_date)
    blank = F.lit(BLANK_DATE.date())
    start, end = F.to_date("lifecycle_starting_date"), F.to_date("lifecycle_ending_date")
    open_start = start.isNull() | (start == blank) | (start <= day)
    open_end = end.isNull() | (end == blank) | (end >= day)
    sellable = (F.coalesce(F.col("blocked"), F.lit(0)) != 1) & (F.coalesce(F.col("sales_blocked"), F.lit(0)) != 1)
    return (_items(spark, sf_dir).where(open_start & open_end & sellable)
            .select("item_no", category_key("item_category_code").alias("category")))


def search_description_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose search description is not their upper-cased description."""
    search = trim_blank(F.coalesce(F.col("search_description"), F.lit("")))
    wanted = F.upper(trim_blank(F.coalesce(F.col("description"), F.lit(""))))
    return _items(spark, sf_dir).where(search != wanted).select("item_no", "description", "search_description")


def duplicate_item_descriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Descriptions shared by several items once case, spacing and composition are ignored."""
    key = description_key("description")
    return (_items(spark, sf_dir).select("item_no", key.alias("description"))
            .where(F.col("description").isNotNull() & (F.col("description") != "")
                   & (F.col("description") != "null"))
            .groupBy("description")
            .agg(F.count_distinct("item_no").alias("n_items"), F.min("item_no").alias("first_no"),
                 F.max("item_no").alias("last_no"))
            .where(F.col("n_items") >= 2))


def quality_profile(df: DataFrame) -> DataFrame:
    """Nulls, blanks, null tokens, padding and blank dates of every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = ["nulls", "blank_text", "null_token", "padded", "blank_date"]
    zero = F.lit(0).cast("long")
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(_count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            t = trim_blank(c)
            aggs += [_count_if(t == F.lit("")).alias(f"{f.name}__blank_text"),
                     _count_if(t == F.lit("NULL")).alias(f"{f.name}__null_token"),
                     _count_if(t != c).alias(f"{f.name}__padded")]
        else:
            aggs += [zero.alias(f"{f.name}__{x}") for x in ("blank_text", "null_token", "padded")]
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            aggs.append(_count_if(c == ntz_literal(BLANK_DATE)).alias(f"{f.name}__blank_date"))
        else:
            aggs.append(zero.alias(f"{f.name}__blank_date"))
    wide = df.agg(*aggs)
    return _rows_from_wide(wide, df.columns, fields, {"rows": "__rows"})


def item_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data-quality profile of every column of the source item table."""
    return quality_profile(_items(spark, sf_dir))


def exact_text(col: Column, dtype: T.DataType) -> Column:
    """An injective text form of a value, so distinct texts are distinct values."""
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def column_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column.

    The table is unpivoted to ``(column, value)`` and sketched per column group,
    so each task keeps one fixed-size sketch per column however wide the table is.
    """
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"),
                               exact_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                      for f in df.schema.fields])
    return (df.select(F.inline(pairs)).groupBy("column")
            .agg(F.approx_count_distinct("value", rsd).alias("approx_distinct")))


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct-value count of every column of the source item table."""
    return column_cardinality(_items(spark, sf_dir))


def timestamp_text_12h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two date-time columns as the source query renders them (12-hour, no marker) and on 24 hours."""
    return _items(spark, sf_dir).select(
        "item_no",
        timestamp_text("last_datetime_modified", TWELVE_HOUR).alias("modified_12h"),
        timestamp_text("last_datetime_modified", TWENTY_FOUR_HOUR).alias("modified_24h"),
        timestamp_text("last_time_modified", TWELVE_HOUR).alias("time_12h"),
        timestamp_text("last_time_modified", TWENTY_FOUR_HOUR).alias("time_24h"))


# Reference SQL (DuckDB) of the item reports; the tests compare each report with it.
# Characters up to U+0020 are trimmed with a regular expression over that range.

_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_CATEGORY = ("CASE WHEN upper(" + _TRIM.format(c="item_category_code") + ") IN ('', 'NULL') THEN NULL "
             "ELSE upper(" + _TRIM.format(c="item_category_code") + ") END")

CATEGORY_SUMMARY_SQL = f"""
SELECT {_CATEGORY} AS category, count(*) AS items, count(*) FILTER (WHERE blocked = 1) AS blocked_items,
       min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price)::DOUBLE AS avg_price
FROM item_source GROUP BY ALL
"""

VENDOR_COUNTS_SQL = f"""
SELECT {_TRIM.format(c="vendor_no")} AS vendor, count(*) AS items,
       count(*) FILTER (WHERE blocked = 1) AS blocked_items, count(DISTINCT {_CATEGORY}) AS categories
FROM item_source
WHERE {_TRIM.format(c="vendor_no")} <> ''
GROUP BY ALL
"""

VAT_CONSISTENCY_SQL = """
SELECT item_no, unit_price, unit_price_including_vat AS price_incl_vat, price_includes_vat
FROM item_source
WHERE unit_price > 0 AND unit_price_including_vat IS NOT NULL
  AND ((price_includes_vat = 1 AND unit_price_including_vat <> unit_price)
       OR (price_includes_vat = 0 AND unit_price_including_vat < unit_price))
"""

ACTIVE_ITEMS_SQL = f"""
SELECT item_no, {_CATEGORY} AS category
FROM item_source
WHERE (lifecycle_starting_date IS NULL OR CAST(lifecycle_starting_date AS DATE) = DATE '1753-01-01'
       OR CAST(lifecycle_starting_date AS DATE) <= DATE '2026-07-01')
  AND (lifecycle_ending_date IS NULL OR CAST(lifecycle_ending_date AS DATE) = DATE '1753-01-01'
       OR CAST(lifecycle_ending_date AS DATE) >= DATE '2026-07-01')
  AND coalesce(blocked, 0) <> 1 AND coalesce(sales_blocked, 0) <> 1
"""

SEARCH_MISMATCH_SQL = f"""
SELECT item_no, description, search_description
FROM item_source
WHERE {_TRIM.format(c="coalesce(search_description, '')")} <>
      upper({_TRIM.format(c="coalesce(description, '')")})
"""

TIMESTAMP_TEXT_SQL = """
SELECT item_no,
       strftime(last_datetime_modified, '%Y-%m-%d %I:%M:%S') AS modified_12h,
       strftime(last_datetime_modified, '%Y-%m-%d %H:%M:%S') AS modified_24h,
       strftime(last_time_modified, '%Y-%m-%d %I:%M:%S') AS time_12h,
       strftime(last_time_modified, '%Y-%m-%d %H:%M:%S') AS time_24h
FROM item_source
"""

# The source item table's text and timestamp columns; the others are numbers or binary.
TEXT_COLUMNS = ("item_no", "item_no_2", "description", "search_description", "description_2",
                "base_unit_of_measure", "inventory_posting_group", "vendor_no", "vendor_item_no",
                "alternative_item_no", "block_reason", "gen_prod_posting_group", "item_category_code",
                "product_group_code", "guid", "created_by_user", "division_code", "retail_product_code",
                "extern_size_crust", "replenish_as_item_no", "common_item_no", "dummy")
TIMESTAMP_COLUMNS = ("last_datetime_modified", "last_date_modified", "last_time_modified",
                     "last_unit_cost_calc_date", "last_counting_period_update", "next_counting_start_date",
                     "next_counting_end_date", "date_created", "lifecycle_starting_date", "lifecycle_ending_date")
OTHER_COLUMNS = ("row_version", "item_type", "unit_price", "unit_cost", "standard_cost", "last_direct_cost",
                 "gross_weight", "net_weight", "blocked", "price_includes_vat", "picture", "low_level_code",
                 "sales_blocked", "is_deal", "veg", "production_time_min", "unit_price_including_vat")


def _profile_select(column: str) -> str:
    trimmed = _TRIM.format(c=column)
    text = column in TEXT_COLUMNS
    stamp = column in TIMESTAMP_COLUMNS
    return (f"SELECT '{column}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {column} IS NULL) AS nulls, "
            + (f"count(*) FILTER (WHERE {trimmed} = '') AS blank_text, "
               f"count(*) FILTER (WHERE {trimmed} = 'NULL') AS null_token, "
               f"count(*) FILTER (WHERE {trimmed} <> {column}) AS padded, " if text else
               "0::BIGINT AS blank_text, 0::BIGINT AS null_token, 0::BIGINT AS padded, ")
            + (f"count(*) FILTER (WHERE {column} = TIMESTAMP '1753-01-01 00:00:00') AS blank_date"
               if stamp else "0::BIGINT AS blank_date")
            + " FROM item_source")


QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c) for c in TEXT_COLUMNS + TIMESTAMP_COLUMNS
                                           + OTHER_COLUMNS)

# Java's Unicode white space, spelled out for the regular-expression engine of the SQL check.
_WHITE_SPACE = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

DUPLICATE_DESCRIPTIONS_SQL = f"""
WITH keyed AS (
  SELECT item_no,
         trim(regexp_replace(lower(nfc_normalize(description)), '{_WHITE_SPACE}', ' ', 'g')) AS description
  FROM item_source WHERE description IS NOT NULL)
SELECT description, count(DISTINCT item_no) AS n_items, min(item_no) AS first_no, max(item_no) AS last_no
FROM keyed
WHERE description NOT IN ('', 'null')
GROUP BY description HAVING count(DISTINCT item_no) >= 2
"""
