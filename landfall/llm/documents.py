"""Reading the tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def fold(key: str, folds: int) -> Column:
    """A stable fold number per row: CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of the key; all rows if there are fewer.

    For fitting models only: it bounds what a model is fitted on, never what it is applied to.
    """
    total = rows.select(key).count()
    if total <= most:
        return rows
    spread = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(spread)) < int(spread * most / total))


def few(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Staged rows to join with: sent to every task if there are no more than ``most``, which spares a shuffle of the other side."""
    return F.broadcast(rows) if rows.count() <= most else rows


def spare_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until no column has it (column names ignore case)."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name
