"""Records of landed snapshot files, rebuilt from their raw text lines.

The landing area is listed as one row per text line (``key``, ``line_no``,
``line``).  A quoted field may hold a line break, so one record can span
several lines.  A line starts a new record exactly when the lines before it in
its file close every quote they open, so the job is a prefix sum of quote
parities per file.

A single file may hold a large share of all lines, so the prefix sum never puts
a whole file into one window: lines are cut into chunks of ``chunk_lines``
consecutive line numbers, each chunk is scanned on its own, and the chunk totals
(one row per chunk) carry the running state from one chunk to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.dialect import split_fields, unescaped_quote_parity, unquote
from landfall.functions.text import load_rule

DEFAULT_CHUNK_LINES = 65536


def key_parts(key: Column | str) -> dict[str, Column]:
    """``<source_schema>/<target_table>/<run_stamp>/<file name>`` split into named columns."""
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, "/")
    return {
        "source_schema": F.try_element_at(parts, F.lit(1)),
        "target_table": F.try_element_at(parts, F.lit(2)),
        "run_stamp": F.try_element_at(parts, F.lit(3)),
        "file_name": F.try_element_at(parts, F.lit(-1)),
    }


def is_data_file(key: Column | str) -> Column:
    """Data files are those whose last path segment ends with ``csv`` in any case."""
    k = F.col(key) if isinstance(key, str) else key
    return F.lower(F.substring_index(k, "/", -1)).endswith(F.lit("csv"))


def _chunk_carries(lines: DataFrame) -> DataFrame:
    """Per file chunk: the quote state and the record start carried in from earlier chunks.

    Each chunk is summarised on its own for both possible incoming quote states
    (closed or open): its parity, and the last line that would start a record.
    The summary collects at most ``chunk_lines`` small pairs per chunk.  A window
    over the chunks of a file (one row per chunk) then resolves the real
    incoming state of every chunk and the last record start before it.
    """
    def step(acc, e):
        parity = acc["parity"]
        return F.struct(
            (parity + e["q"]).alias("parity"),
            F.when(parity % 2 == 0, e["line_no"]).otherwise(acc["s0"]).alias("s0"),
            F.when(parity % 2 == 1, e["line_no"]).otherwise(acc["s1"]).alias("s1"))

    zero = F.struct(F.lit(0).cast("long").alias("parity"), F.lit(None).cast("long").alias("s0"),
                    F.lit(None).cast("long").alias("s1"))
    summary = (lines.groupBy("key", "chunk")
               .agg(F.array_sort(F.collect_set(F.struct("line_no", "q"))).alias("pairs"))
               .select("key", "chunk", F.aggregate("pairs", zero, step).alias("s")))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    with_state = summary.withColumn("open_in", F.coalesce(F.sum("s.parity").over(before), F.lit(0)) % 2)
    last_start = F.when(F.col("open_in") == 0, F.col("s.s0")).otherwise(F.col("s.s1"))
    return (with_state.withColumn("last_start", last_start)
            .withColumn("start_in", F.max("last_start").over(before))
            .select("key", "chunk", "open_in", "start_in"))


def landed_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per record of every landed data file, header lines excluded.

    Returns ``key, line_no`` (first line of the record), ``n_lines``, ``record``
    (its lines joined with a line feed, as landed), plus ``source_schema``,
    ``target_table`` and ``run_stamp`` taken from the key.  Exact copies of a
    line (same key and line number) count once.
    """
    base = (lines.where(is_data_file("key"))
            .select("key", "line_no", "line",
                    unescaped_quote_parity("line").alias("q"),
                    ((F.col("line_no") - F.lit(1)) / F.lit(chunk_lines)).cast("long").alias("chunk")))
    carries = _chunk_carries(base.select("key", "chunk", "line_no", "q"))

    # One shuffle of the lines by (key, chunk) serves the copy check, the carry join
    # and the scan over each chunk.
    in_chunk = Window.partitionBy("key", "chunk").orderBy("line_no")
    copy_no = F.row_number().over(Window.partitionBy("key", "chunk", "line_no").orderBy("line"))
    unique = (base.repartition("key", "chunk")
              .withColumn("_copy", copy_no).where(F.col("_copy") == 1).drop("_copy"))
    before_line = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    up_to_line = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    open_before = (F.col("open_in") + F.coalesce(F.sum("q").over(before_line), F.lit(0))) % 2
    tagged = (unique.join(carries, ["key", "chunk"], "left")
              .withColumn("is_start", open_before == 0)
              .withColumn("start", F.coalesce(F.max(F.when(F.col("is_start"), F.col("line_no"))).over(up_to_line),
                                              F.col("start_in"))))

    records = (tagged.where(F.col("start") > 1)  # line 1 of every file is its header
               .groupBy("key", F.col("start").alias("line_no"))
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
               .select("key", "line_no",
                       F.size("parts").alias("n_lines"),
                       F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record")))
    return records.select("*", *[c.alias(n) for n, c in key_parts("key").items() if n != "file_name"])


def header_lines(lines: DataFrame) -> DataFrame:
    """The header line of every landed data file: ``key, header`` (array of names)."""
    return (lines.where(is_data_file("key") & (F.col("line_no") == 1))
            .dropDuplicates(["key"])
            .select("key", F.split("line", r"\|").alias("header")))


def record_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` (unquoted text of each field, empty fields as '') and ``n_fields``."""
    return (records.withColumn("fields", F.transform(split_fields("record"), unquote))
            .withColumn("n_fields", F.size("fields")))


def spark_type(target_type: str) -> T.DataType:
    """Spark type of a warehouse column type (varchar as string, integer as int)."""
    t = target_type.strip().lower()
    if t.startswith(("varchar", "nvarchar", "char", "nchar", "text", "string")):
        return T.StringType()
    if t in ("int", "integer"):
        return T.IntegerType()
    if t == "smallint":
        return T.ShortType()
    if t == "tinyint":
        return T.ShortType()
    if t == "bigint":
        return T.LongType()
    if t.startswith(("decimal", "numeric")):
        inner = t[t.index("(") + 1:t.index(")")] if "(" in t else "38,18"
        p, s = (int(x) for x in inner.split(","))
        return T.DecimalType(p, s)
    if t == "date":
        return T.DateType()
    if t.startswith(("timestamp", "datetime")):
        return T.TimestampNTZType()
    if t in ("boolean", "bool"):
        return T.BooleanType()
    if t in ("double", "float8", "double precision"):
        return T.DoubleType()
    raise ValueError(f"unsupported target type {target_type!r}")


def bind_fields(records: DataFrame, specs: list) -> DataFrame:
    """Bind field n to column spec n by position and convert it to its target type.

    ``specs`` are rows with ``position``, ``target_column`` and ``target_type``.
    Adds one typed column per spec, ``reason`` (null, ``field_count`` or
    ``bad_value``) and ``bad_column`` (first column whose value does not convert).
    Text passes the load rule before conversion; each field's text is computed
    once and shared by its typed value and its check.
    """
    n = len(specs)
    texts = records.withColumns({f"_t{s.position}": load_rule(F.try_element_at(F.col("fields"), F.lit(s.position)))
                                 for s in specs})
    typed, bad = {}, []
    for spec in specs:
        raw = F.col(f"_t{spec.position}")
        dtype = spark_type(spec.target_type)
        value = raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)
        typed[spec.target_column] = value
        if not isinstance(dtype, T.StringType):
            bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(spec.target_column)))
    bad_column = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    count_ok = F.col("n_fields") == F.lit(n)
    return (texts.withColumns(typed)
            .withColumn("bad_column", F.when(count_ok, bad_column))
            .withColumn("reason", F.when(~count_ok, F.lit("field_count"))
                        .when(F.col("bad_column").isNotNull(), F.lit("bad_value")))
            .drop(*[f"_t{s.position}" for s in specs]))
