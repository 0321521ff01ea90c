"""Checks around the item load: what it would refuse, bind wrongly, lose or leave dangling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.dialect import split_fields, unquote
from landfall.functions.temporal import timestamp_text
from landfall.functions.text import load_rule
from landfall.operators.ledger import SUCCESS, ledger_current
from landfall.plans.landing_reports import RUN_KEY, bound_records, refresh_targets
from landfall.session import run_folder, stage
from landfall.sources.landed import is_data_file, key_parts, landed_records
from landfall.tables import item_columns, read_table

# Which column of a master table refers to which table; the key is that table's first column.
REFERENCES = {
    "item_source": {"vendor_no": "vendor_source", "item_category_code": "item_category_source",
                    "product_group_code": "item_category_source"},
    "price_list_source": {"item_no": "item_source"},
    "item_variant_source": {"item_no": "item_source"},
    "staff_meal_source": {"item_no": "item_source", "store_no": "store_source"},
    "tender_type_source": {"store_no": "store_source"},
    "vendor_source": {"payment_method_code": "payment_method_source"},
    "customer_source": {"payment_method_code": "payment_method_source"},
}
REFERENCED_KEYS = {"item_source": "item_no", "vendor_source": "vendor_no", "item_category_source": "category_code",
                   "store_source": "store_no", "payment_method_source": "method_code"}


def landing_losses(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Per successful item run with a landed snapshot: rows taken from the source and records landed."""
    parts = key_parts("key")
    runs = lines.select(parts["source_schema"].alias("source_schema"), parts["run_stamp"].alias("run_stamp")).distinct()
    records = landed_records(lines).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("landed_records"))
    successes = (ledger_current(ledger).where((F.col("status") == SUCCESS) & (F.col("target_table") == "item"))
                 .select("run_id", *RUN_KEY, "source_rows"))
    return (successes.join(runs, RUN_KEY, "left_semi").join(records, RUN_KEY, "left")
            .select("run_id", *RUN_KEY, "source_rows", F.coalesce("landed_records", F.lit(0)).cast("long").alias("landed_records"))
            .withColumn("lost_rows", F.col("source_rows") - F.col("landed_records"))
            .withColumn("is_complete", F.col("lost_rows") == 0))


def landing_loss_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows lost between the source and the landed snapshot of every successful item run."""
    return landing_losses(read_table(spark, sf_dir, "load_ledger"), read_table(spark, sf_dir, "landed_lines"))


def master_reference_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes in the master tables that refer to no row of the table they belong to.

    Every referring table is read once.  Its codes are counted per distinct value before they are
    shuffled, and one anti join looks up those of all tables.
    """
    codes = None
    for table, columns in REFERENCES.items():
        named = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   F.lit(other).alias("refers_to"), load_rule(column).alias("value"))
                          for column, other in columns.items()])
        rows = read_table(spark, sf_dir, table).select(F.inline(named)).where(F.col("value").isNotNull())
        codes = rows if codes is None else codes.unionAll(rows)
    known = None
    for table, key in REFERENCED_KEYS.items():
        keys = read_table(spark, sf_dir, table).select(F.lit(table).alias("refers_to"), load_rule(key).alias("value"))
        known = keys if known is None else known.unionAll(keys)
    counted = codes.groupBy("table_name", "column_name", "refers_to", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(known, ["refers_to", "value"], "left_anti").select("table_name", "column_name", "value", "n_rows")


def header_status(lines: DataFrame, expected: list[str]) -> DataFrame:
    """Per landed data file: whether its header holds the ``expected`` names in their order."""
    names = F.array(*[F.lit(n) for n in expected]).cast("array<string>")
    header = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    files = (lines.where(is_data_file("key")).groupBy("key").agg(header.alias("line"))
             .select("key", F.when(F.col("line").isNull(), F.array().cast("array<string>"))
                     .otherwise(F.transform(split_fields("line"), unquote)).alias("found")))
    positions = F.sequence(F.lit(1), F.greatest(F.size("found"), F.lit(max(len(expected), 1))))
    differing = F.filter(positions, lambda i: ~F.try_element_at("found", i).eqNullSafe(F.try_element_at(names, i)))
    return files.select(
        "key", F.size("found").alias("n_columns"),
        F.when(F.col("found") == names, "same").when(F.sort_array("found") == F.sort_array(names), "reordered")
        .otherwise("differs").alias("status"),
        F.array_min(differing).alias("first_difference"))


def snapshot_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the header of every landed item file, and load only the files that pass.

    The load binds by position, so a file with swapped columns would load without an error.
    """
    specs, lines = item_columns(spark, sf_dir), read_table(spark, sf_dir, "landed_lines")
    checked = stage(spark, header_status(lines, [s.source_column for s in specs]), "header-check")
    passed = lines.join(checked.where(F.col("status") == "same"), "key", "left_semi")
    refresh_targets(bound_records(passed, specs), [s.target_column for s in specs], run_folder(spark, "checked-load"))
    return checked


def too_wide(source: DataFrame, specs: list, key: str = "item_no") -> DataFrame:
    """Values of ``source`` that need more bytes than their warehouse column holds."""
    types = {f.name: f.dataType for f in source.schema.fields}
    found = []
    for s in specs:
        limit = re.fullmatch(r"varchar\((\d+)\)", s.target_type.strip().lower())
        if not limit:
            continue
        column = F.col(s.target_column)
        if s.conversion == "to_text":
            size = F.octet_length(timestamp_text(column))
        elif isinstance(types[s.target_column], T.BinaryType):
            size = 2 * F.octet_length(column)
        else:
            size = F.octet_length(load_rule(column.cast("string")))
        found.append(F.struct(F.lit(s.target_column).alias("column_name"), F.lit(int(limit[1])).alias("max_bytes"),
                              size.alias("actual_bytes")))
    if not found:
        return source.select(key, F.lit("").alias("column_name"), F.lit(0).alias("max_bytes"), F.lit(0).alias("actual_bytes")).limit(0)
    return source.select(key, F.inline(F.array(*found))).where(F.col("actual_bytes") > F.col("max_bytes"))


def target_width_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source values too long for their warehouse column, found before the load would fail on them."""
    return too_wide(read_table(spark, sf_dir, "item_source"), item_columns(spark, sf_dir))


# Reference SQL (DuckDB); the tests compare each check with it.

_CODE = "nullif(nullif(trim({0}, (SELECT string_agg(chr(i::INT), '') FROM range(1, 33) t(i))), ''), 'NULL')"

DANGLING_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {_CODE.format(column)} AS value, count(*) AS n_rows\n"
    f"FROM {table} WHERE {_CODE.format(column)} IS NOT NULL AND {_CODE.format(column)} NOT IN\n"
    f"  (SELECT {_CODE.format(key)} FROM {other} WHERE {_CODE.format(key)} IS NOT NULL)\nGROUP BY ALL"
    for table, columns in REFERENCES.items() for column, other in columns.items() for key in [REFERENCED_KEYS[other]])
