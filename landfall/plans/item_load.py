"""The audited full load of a master table, and the extract and landing steps on their own.

``full_load`` runs the whole job for one table:

1. append an opening ledger event (``Inprogress``);
2. extract the source with its conversions into a staged copy; the source is read
   once, and its rows are counted on that copy, before any of them is turned into text;
3. land a pipe-delimited snapshot under ``<root>/<source_schema>/<table>/<run_stamp>``
   (an existing folder fails the run);
4. load every data file of that snapshot against the typed target schema (a
   malformed record fails the load) into a new target version;
5. count the version as written and compare with the source count;
6. only then switch the target to the new version, and close the ledger run as
   ``Success`` with both counts, or as ``Failed`` with the error text, re-raising.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.dialect import binary_from_display, record_text
from landfall.functions.temporal import TWENTY_FOUR_HOUR, ntz_literal, timestamp_text
from landfall.functions.text import load_rule
from landfall.operators.ledger import (RUN_COLUMNS, append_events, ledger_current, ledger_failure,
                                       ledger_open, ledger_success, read_ledger)
from landfall.operators.refresh import publish_version, stage_version
from landfall.session import run_folder, stage
from landfall.sources.delimited import delimited_export, delimited_load, read_delimited_text, render_text, write_text
from landfall.sources.jdbc import Split, jdbc_query_scan
from landfall.sources.landed import spark_type
from landfall.sources.snapshots import run_stamp, snapshot_manifest, snapshot_path
from landfall.tables import item_columns, read_table

DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 1, 30, 0)


@dataclasses.dataclass(frozen=True)
class LoadSpec:
    """Everything that names one load job: labels, locations and column mapping."""

    job_name: str
    source_database: str
    source_table: str
    source_schema: str
    target_table: str
    landing_root: str
    target_root: str
    ledger_path: str
    service: str = "glue"
    load_type: str = "Full Load"
    # A view in the catalog, which other sessions read too, instead of one in this session only.
    persistent_target: bool = False
    # The name the target is read under, if not that of the target table.
    target_view: str | None = None
    to_text_pattern: str = TWENTY_FOUR_HOUR
    # A JDBC source: connection options, the extract query and an optional split.
    source_options: dict | None = None
    source_query: str | None = None
    source_split: Split | None = None


def extract(source: DataFrame, specs: list, to_text_pattern: str = TWENTY_FOUR_HOUR,
            binary_as_hex: bool = False, read_by: str = "target_column") -> DataFrame:
    """The extract of the source query: columns in spec order, temporal conversions applied.

    Columns are read by ``read_by`` name and named after ``source_column``, so the
    snapshot header carries the source names.  With ``binary_as_hex`` binary
    columns become lower-case hex text, as a text target stores them.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    cols = []
    for s in sorted(specs, key=lambda s: s.position):
        name = getattr(s, read_by)
        c = F.col(f"`{name}`")
        if s.conversion == "to_text":
            c = timestamp_text(c, to_text_pattern)
        elif s.conversion == "to_date":
            c = c.cast("timestamp_ntz").cast("date")
        elif binary_as_hex and isinstance(types.get(name), T.BinaryType):
            c = F.lower(F.hex(c))
        cols.append(c.alias(s.source_column))
    return source.select(*cols)


def target_schema(specs: list) -> T.StructType:
    """Typed schema of the target, by position, from the column specs."""
    return T.StructType([T.StructField(s.target_column, spark_type(s.target_type))
                         for s in sorted(specs, key=lambda s: s.position)])


def _runs(spark: SparkSession, spec: LoadSpec, stamp: str, run_id: str, at: dt.datetime) -> DataFrame:
    return spark.range(1).select(
        F.lit(stamp).alias("run_stamp"), F.lit(spec.job_name).alias("job_name"),
        F.lit(spec.source_database).alias("source_database"), F.lit(spec.source_table).alias("source_table"),
        F.lit(spec.source_schema).alias("source_schema"), F.lit(spec.target_table).alias("target_table"),
        F.lit(spec.service).alias("service"), F.lit(spec.load_type).alias("load_type"),
        F.lit(run_id).alias("run_id"), ntz_literal(at).alias("logged_at"))


class CountMismatch(RuntimeError):
    """The target version does not hold as many rows as were extracted."""


def full_load(spark: SparkSession, source: DataFrame | None, specs: list, spec: LoadSpec,
              run_time: dt.datetime, run_id: str | None = None, clock=dt.datetime.now) -> DataFrame:
    """Run the audited full load once; return the run's ledger row as it ends.

    ``source`` is the table to load; when it is None the spec's JDBC query is
    read instead (inside the run, so a failed connection is recorded too).
    Raises after recording ``Failed`` if any step fails or the counts differ.
    """
    run_id = run_id or str(uuid.uuid4()).upper()
    stamp = run_stamp(run_time)
    append_events(ledger_open(_runs(spark, spec, stamp, run_id, run_time)), spec.ledger_path)
    try:
        if source is None:
            if not (spec.source_options and spec.source_query):
                raise ValueError("no source: give a DataFrame or the spec's JDBC options and query")
            source = jdbc_query_scan(spark, spec.source_options, spec.source_query, spec.source_split)
        landed = snapshot_path(spec.landing_root, spec.source_schema, spec.target_table, stamp)
        extracted = _staged(extract(source, specs, spec.to_text_pattern, binary_as_hex=True))
        source_rows = extracted.count()
        delimited_export(extracted, landed, count=False)
        if snapshot_manifest(spark, landed).limit(1).count() == 0:
            raise RuntimeError(f"no data file landed under {landed}")
        binary = {f.name for f in source.schema.fields if isinstance(f.dataType, T.BinaryType)}
        hex_text = tuple(s.target_column for s in specs if s.target_column in binary)  # empty binary is empty text, not null
        loaded = delimited_load(spark, landed, target_schema(specs), hex_text)
        version = stage_version(loaded, spec.target_root, f"{stamp}-{run_id}")
        target_rows = spark.read.parquet(version).count()
        if target_rows != source_rows:
            raise CountMismatch(f"source_rows {source_rows} != target_rows {target_rows}")
        publish_version(spark, spec.target_view or spec.target_table, version, spec.persistent_target)
        outcome = spark.range(1).select(F.lit(run_id).alias("run_id"),
                                        F.lit(source_rows).cast("long").alias("source_rows"),
                                        F.lit(target_rows).cast("long").alias("target_rows"),
                                        ntz_literal(clock()).alias("logged_at"))
        append_events(ledger_success(read_ledger(spark, spec.ledger_path), outcome), spec.ledger_path)
    except Exception as exc:
        failure = spark.range(1).select(F.lit(run_id).alias("run_id"),
                                        F.lit(_message(exc)).alias("message"),
                                        ntz_literal(clock()).alias("logged_at"))
        append_events(ledger_failure(read_ledger(spark, spec.ledger_path), failure), spec.ledger_path)
        raise
    return run_row(spark, spec.ledger_path, run_id)


def _message(exc: Exception) -> str:
    return f"{type(exc).__name__}({exc})"


def _staged(extracted: DataFrame) -> DataFrame:
    """The extract as written once below the shared folder; column names of any kind survive."""
    plain = extracted.toDF(*(f"c{k}" for k in range(len(extracted.columns))))
    return stage(extracted.sparkSession, plain, "extract").toDF(*extracted.columns)


def run_row(spark: SparkSession, ledger_path: str, run_id: str) -> DataFrame:
    """The current ledger row of one run (the ledger columns only)."""
    return (ledger_current(read_ledger(spark, ledger_path)).where(F.col("run_id") == F.lit(run_id))
            .select(*RUN_COLUMNS))


def source_labels(ledger: DataFrame, job_name: str) -> dict:
    """Source database, table and schema of a job, from its latest opening event in the ledger."""
    row = (ledger.where((F.col("job_name") == job_name) & (F.col("seq") == 0))
           .agg(F.max(F.struct("logged_at", "source_database", "source_table", "source_schema",
                               "target_table")).alias("v"))
           .select("v.*").first())
    if row is None or row.source_schema is None:
        return {"source_database": "source", "source_table": job_name, "source_schema": "default",
                "target_table": job_name}
    return {k: getattr(row, k) for k in ("source_database", "source_table", "source_schema", "target_table")}


def item_load_spec(spark: SparkSession, sf_dir: str, base: str) -> LoadSpec:
    labels = source_labels(read_table(spark, sf_dir, "load_ledger"), "item_full_load")
    return LoadSpec(job_name="item_full_load", source_database=labels["source_database"],
                    source_table=labels["source_table"], source_schema=labels["source_schema"],
                    target_table="item", landing_root=f"{base}/landing", target_root=f"{base}/warehouse/item",
                    ledger_path=f"{base}/ledger")


def item_full_load(spark: SparkSession, sf_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                   run_id: str | None = None) -> DataFrame:
    """The whole audited item load; returns the run's ledger row."""
    base = run_folder(spark, "item_full_load")
    spec = item_load_spec(spark, sf_dir, base)
    return full_load(spark, read_table(spark, sf_dir, "item_source"), item_columns(spark, sf_dir), spec,
                     run_time, run_id)


def read_snapshot_typed(spark: SparkSession, path: str, specs: list, types: dict) -> DataFrame:
    """Read a landed snapshot back with the source types (text through the load rule)."""
    ordered = sorted(specs, key=lambda s: s.position)
    text = read_delimited_text(spark, path, [s.target_column for s in ordered])
    cols = []
    for s in ordered:
        raw = load_rule(F.col(s.target_column))
        if s.conversion == "to_text":
            out = raw
        elif s.conversion == "to_date":
            out = raw.try_cast("date")
        elif isinstance(types[s.target_column], T.BinaryType):
            out = binary_from_display(F.col(s.target_column))
        elif isinstance(types[s.target_column], T.StringType):
            out = raw
        else:
            out = raw.try_cast(types[s.target_column])
        cols.append(out.alias(s.target_column))
    return text.select(*cols)


def land_item_extract(spark: SparkSession, sf_dir: str, root: str, run_time: dt.datetime,
                      source_schema: str) -> tuple[str, int]:
    """Land the item extract (24-hour text, dates, binary as displayed) for one run."""
    source = read_table(spark, sf_dir, "item_source")
    path = snapshot_path(root, source_schema, "item", run_stamp(run_time))
    return path, delimited_export(extract(source, item_columns(spark, sf_dir)), path)


def item_snapshot_extract(spark: SparkSession, sf_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Extract and land the item table for one run; return the snapshot as read back."""
    base = run_folder(spark, "item_snapshot_extract")
    labels = source_labels(read_table(spark, sf_dir, "load_ledger"), "item_full_load")
    path, _rows = land_item_extract(spark, sf_dir, f"{base}/landing", run_time, labels["source_schema"])
    types = {f.name: f.dataType for f in read_table(spark, sf_dir, "item_source").schema.fields}
    return (read_snapshot_typed(spark, path, item_columns(spark, sf_dir), types)
            .withColumn("run_stamp", F.lit(run_stamp(run_time))))


SECOND_RUN = dt.datetime(2026, 7, 2, 1, 30, 0)


def snapshot_landing(spark: SparkSession, sf_dir: str,
                     run_times: tuple[dt.datetime, ...] = (DEFAULT_RUN_TIME, SECOND_RUN)) -> DataFrame:
    """Land the item extract once per run time and read the landing history back as one table."""
    base = run_folder(spark, "snapshot_landing")
    labels = source_labels(read_table(spark, sf_dir, "load_ledger"), "item_full_load")
    root = f"{base}/landing"
    for t in run_times:
        land_item_extract(spark, sf_dir, root, t, labels["source_schema"])
    history = f"{root}/{labels['source_schema']}/item"
    stamp_of = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    names = [s.target_column for s in item_columns(spark, sf_dir)]
    rows = (read_delimited_text(spark, history + "/*", names).select(stamp_of.alias("run_stamp"))
            .groupBy("run_stamp").agg(F.count(F.lit(1)).alias("n_rows")))
    files = (snapshot_manifest(spark, history)
             .select(F.element_at(F.split("path", "/"), -2).alias("run_stamp"))
             .groupBy("run_stamp").agg(F.count(F.lit(1)).alias("n_files")))
    return files.join(rows, "run_stamp", "left").select(
        "run_stamp", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "n_files")


def export_items(source: DataFrame, specs: list, path: str) -> DataFrame:
    """Write the item extract as pipe-delimited text; return ``item_no`` and the text of each record.

    The values are rendered once into a staged copy, which the files and the result both come from.
    """
    text = _staged(render_text(extract(source, specs)))
    write_text(text, path)
    item_no = next(s.source_column for s in specs if s.target_column == "item_no")
    return text.select(F.col(f"`{item_no}`").alias("item_no"), record_text([F.col(f"`{n}`") for n in text.columns]).alias("record"))


def delimited_export_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the item table for other systems, and return each record as it stands in the files."""
    path = f"{run_folder(spark, 'delimited_export')}/export"
    return export_items(read_table(spark, sf_dir, "item_source"), item_columns(spark, sf_dir), path)


def snapshot_roundtrip_check(spark: SparkSession, sf_dir: str, files: int = 4) -> DataFrame:
    """Export the item extract over several files, load it back by position, count changed values.

    The law: nothing changes beyond the load rule, so every column shows 0 mismatches.
    """
    from landfall.sources.landed import spark_type as target_type_of

    specs = sorted(item_columns(spark, sf_dir), key=lambda s: s.position)
    source = read_table(spark, sf_dir, "item_source")
    types = {f.name: f.dataType for f in source.schema.fields}
    ext = extract(source, specs)
    path = f"{run_folder(spark, 'snapshot_roundtrip_check')}/export"
    # At least ``files`` files; a source read in more splits keeps its own parallelism.
    spread = ext.repartition(files) if ext.rdd.getNumPartitions() < files else ext
    delimited_export(spread, path, count=False)

    def comparable(col, s, loaded: bool):
        if isinstance(types[s.target_column], T.BinaryType):
            return F.lower(F.regexp_replace(col, r"[\[\] ]", "")) if loaded else F.lower(F.hex(col))
        if s.conversion == "none" and isinstance(types[s.target_column], T.StringType):
            return load_rule(col)
        return col

    expected = ext.select(*[comparable(F.col(f"`{s.source_column}`"), s, False).alias(f"e{s.position}")
                            for s in specs])
    text = read_delimited_text(spark, path, [s.target_column for s in specs])
    loaded = text.select(*[
        (load_rule(F.col(s.target_column)) if isinstance(target_type_of(s.target_type), T.StringType)
         else load_rule(F.col(s.target_column)).try_cast(target_type_of(s.target_type))).alias(s.target_column)
        for s in specs])
    loaded = loaded.select(*[comparable(F.col(s.target_column), s, True).alias(f"l{s.position}") for s in specs])
    key = next(s.position for s in specs if s.target_column == "item_no")
    joined = expected.join(loaded, F.col(f"e{key}").eqNullSafe(F.col(f"l{key}")), "full_outer")
    wide = joined.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count(F.when(~F.col(f"e{s.position}").eqNullSafe(F.col(f"l{s.position}")), F.lit(1)))
                        .alias(f"m{s.position}") for s in specs])
    rows = F.array(*[F.struct(F.lit(s.position).alias("position"), F.lit(s.target_column).alias("column"),
                              F.col("__rows").alias("rows_compared"), F.col(f"m{s.position}").alias("mismatches"))
                     for s in specs])
    return wide.select(F.inline(rows))
