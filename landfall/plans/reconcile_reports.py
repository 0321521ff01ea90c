"""Reconciliation of the source item table against its warehouse copy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import load_rule
from landfall.operators.checksums import differing_ranges, key_range
from landfall.operators.reconcile import item_differences, reconcile_counts, row_diff_status, stored_form
from landfall.tables import item_columns, read_table

SAMPLE_SIZE = 10_000


def _diffs(spark: SparkSession, sf_dir: str):
    specs = item_columns(spark, sf_dir)
    diffs = item_differences(read_table(spark, sf_dir, "item_source"), read_table(spark, sf_dir, "target_items"),
                             specs)
    columns = [s.target_column for s in specs if s.target_column != "item_no"]
    return diffs, columns


def source_target_row_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row-level reconciliation by item number: missing, extra, differing or same."""
    diffs, columns = _diffs(spark, sf_dir)
    return row_diff_status(diffs, columns)


def differing_rows(source: DataFrame, target: DataFrame, specs: list) -> DataFrame:
    """The items that ``row_diff_status`` doesn't call the same, with whole rows compared only where checksums differ."""
    types, by_name = {f.name: f.dataType for f in source.schema.fields}, {s.target_column: s for s in specs}
    names = [s.target_column for s in sorted(specs, key=lambda s: s.position)]
    stored = source.select(*(F.col(c) if c == "item_no" else stored_form(F.col(c), types[c], by_name[c]).alias(c) for c in names))
    ranges, bits = differing_ranges(stored, target.select(*names), "item_no")
    source, target = (side.withColumn("range", key_range("item_no", bits)).join(ranges, "range", "left_semi").drop("range") for side in (source, target))
    return row_diff_status(item_differences(source, target, specs), [c for c in names if c != "item_no"]).where("status != 'same'")


def source_target_checksum_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items that are missing, extra or different in the warehouse, found by checksums of key ranges."""
    return differing_rows(read_table(spark, sf_dir, "item_source"), read_table(spark, sf_dir, "target_items"), item_columns(spark, sf_dir))


def source_target_column_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per column, the items present on both sides whose values differ."""
    diffs, columns = _diffs(spark, sf_dir)
    both = F.col("in_source") & (F.col("target_copies") > 0)
    wide = diffs.agg(F.count(F.when(both, F.lit(1))).alias("__compared"),
                     *[F.count(F.when(both & F.col(f"diff.{c}"), F.lit(1))).alias(f"{c}__differing")
                       for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col("__compared").alias("items_compared"),
                              F.col(f"{c}__differing").alias("items_differing")) for c in columns])
    return wide.select(F.inline(rows))


def target_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Item numbers held by more than one warehouse row, and whether those rows are identical."""
    target = read_table(spark, sf_dir, "target_items")
    row = F.struct(*[F.col(c) for c in target.columns])
    return (target.where(F.col("item_no").isNotNull()).groupBy("item_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical"))
            .where(F.col("copies") > 1))


def reconcile_counts_by_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source and warehouse row counts per item category, with difference and match flag."""
    source = read_table(spark, sf_dir, "item_source").select(load_rule("item_category_code").alias("category"))
    target = read_table(spark, sf_dir, "target_items").select(load_rule("item_category_code").alias("category"))
    return reconcile_counts(source, target, ["category"])


def sampled_value_reconcile(spark: SparkSession, sf_dir: str, sample_size: int = SAMPLE_SIZE,
                            seed: int = 17) -> DataFrame:
    """Share of items whose warehouse copy differs, estimated from a uniform sample of items.

    Only item numbers are touched to size the sample: the items present on both
    sides are counted on the key column alone.  Items are then drawn by a seeded
    hash of their number (the same draw on every retry of a task), with a
    six-sigma margin so the sample holds at least ``sample_size`` items, and the
    full column comparison runs on the sampled items only.  With fewer items
    than that, all of them are compared.
    """
    specs = item_columns(spark, sf_dir)
    source = read_table(spark, sf_dir, "item_source")
    target = read_table(spark, sf_dir, "target_items")
    both = source.select("item_no").join(target.select("item_no").distinct(), "item_no", "left_semi")
    n = both.count()
    if n > sample_size:
        fraction = min(1.0, (sample_size + 6 * math.sqrt(sample_size) + 10) / n)
        draw = F.xxhash64(F.col("item_no"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
        source, target = source.where(draw < F.lit(fraction)), target.where(draw < F.lit(fraction))
    diffs = item_differences(source, target, specs)
    columns = [s.target_column for s in specs if s.target_column != "item_no"]
    status = row_diff_status(diffs, columns).where(F.col("status").isin("differs", "same"))
    return status.agg(F.count(F.lit(1)).alias("sampled_items"),
                      F.avg((F.col("status") == "differs").cast("double")).alias("differing_share"))


# Reference SQL (DuckDB) of the count reconciliations; the tests compare each report with it.

_LOADED_CATEGORY = ("CASE WHEN regexp_replace(item_category_code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') "
                    "IN ('', 'NULL') THEN NULL "
                    "ELSE regexp_replace(item_category_code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END")

COUNTS_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT {_LOADED_CATEGORY} AS category, count(*) AS n FROM item_source GROUP BY ALL),
t AS (SELECT {_LOADED_CATEGORY} AS category, count(*) AS n FROM target_items GROUP BY ALL)
SELECT coalesce(s.category, t.category) AS category, coalesce(s.n, 0) AS source_rows,
       coalesce(t.n, 0) AS target_rows, coalesce(s.n, 0) - coalesce(t.n, 0) AS row_diff,
       coalesce(s.n, 0) = coalesce(t.n, 0) AS is_match
FROM s FULL OUTER JOIN t ON s.category IS NOT DISTINCT FROM t.category
"""

TARGET_DUPLICATES_SQL = """
SELECT item_no, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM target_items t WHERE item_no IS NOT NULL
GROUP BY item_no HAVING count(*) > 1
"""

# The item load's columns in export order (the column mapping's positions 1 to 49).
EXPORT_ORDER = ("row_version", "item_no", "item_no_2", "description", "search_description", "description_2",
                "base_unit_of_measure", "item_type", "inventory_posting_group", "unit_price", "unit_cost",
                "standard_cost", "last_direct_cost", "vendor_no", "vendor_item_no", "alternative_item_no",
                "gross_weight", "net_weight", "blocked", "block_reason", "last_datetime_modified",
                "last_date_modified", "last_time_modified", "price_includes_vat", "gen_prod_posting_group",
                "picture", "low_level_code", "last_unit_cost_calc_date", "item_category_code",
                "product_group_code", "last_counting_period_update", "next_counting_start_date",
                "next_counting_end_date", "guid", "sales_blocked", "is_deal", "veg", "date_created",
                "created_by_user", "division_code", "retail_product_code", "extern_size_crust",
                "lifecycle_starting_date", "lifecycle_ending_date", "production_time_min", "replenish_as_item_no",
                "unit_price_including_vat", "common_item_no", "dummy")
# Columns the extract renders as 12-hour text, and binary columns kept as lower-case hex.
TO_TEXT_COLUMNS = ("last_datetime_modified", "last_time_modified")
BINARY_COLUMNS = ("row_version", "picture")


def _stored_sql(column: str) -> str:
    from landfall.plans.item_reports import TEXT_COLUMNS, TIMESTAMP_COLUMNS

    if column in TO_TEXT_COLUMNS:
        return f"strftime({column}, '%Y-%m-%d %I:%M:%S')"
    if column in TIMESTAMP_COLUMNS:
        return f"CAST({column} AS DATE)"
    if column in BINARY_COLUMNS:
        return f"lower(hex({column}))"
    if column in TEXT_COLUMNS:
        t = f"regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
        return f"CASE WHEN {t} IN ('', 'NULL') THEN NULL ELSE {t} END"
    return column


_COMPARED = tuple(c for c in EXPORT_ORDER if c != "item_no")

_ITEM_COMPARISON = (
    "WITH s AS (SELECT item_no AS k, " + ", ".join(f"{_stored_sql(c)} AS s_{c}" for c in _COMPARED)
    + " FROM item_source),\n"
    "t AS (SELECT item_no AS k, " + ", ".join(f"{c} AS t_{c}" for c in _COMPARED) + " FROM target_items),\n"
    "copies AS (SELECT k, count(*) AS n FROM t GROUP BY k),\n"
    "cmp AS (SELECT s.k, " + ", ".join(f"bool_or(s.s_{c} IS DISTINCT FROM t.t_{c}) AS d_{c}" for c in _COMPARED)
    + " FROM s JOIN t ON s.k = t.k GROUP BY s.k),\n"
    "keys AS (SELECT k FROM s UNION SELECT k FROM t)\n")

ROW_DIFF_SQL = _ITEM_COMPARISON + (
    "SELECT keys.k AS item_no,\n"
    "       CASE WHEN coalesce(copies.n, 0) = 0 THEN 'missing_in_target'\n"
    "            WHEN keys.k IS NULL OR keys.k NOT IN (SELECT k FROM s) THEN 'extra_in_target'\n"
    "            WHEN " + " OR ".join(f"cmp.d_{c}" for c in _COMPARED) + " THEN 'differs' ELSE 'same' END AS status,\n"
    "       coalesce(list_filter([" + ", ".join(f"CASE WHEN cmp.d_{c} THEN '{c}' END" for c in _COMPARED)
    + "], lambda x: x IS NOT NULL), []::VARCHAR[]) AS differing_columns,\n"
    "       coalesce(copies.n, 0) AS target_copies\n"
    "FROM keys LEFT JOIN copies ON keys.k IS NOT DISTINCT FROM copies.k LEFT JOIN cmp ON keys.k = cmp.k\n")

COLUMN_DRIFT_SQL = _ITEM_COMPARISON + (
    "SELECT c.column, (SELECT count(*) FROM cmp) AS items_compared, c.items_differing FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column, count(*) FILTER (WHERE d_{c}) AS items_differing FROM cmp"
                           for c in _COMPARED)
    + ") c\n")
