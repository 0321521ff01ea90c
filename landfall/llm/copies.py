"""Exact duplicates of texts, found by exchanging compressed fingerprints instead of texts.

1. *Send.*  Each task reduces its texts to numbers in a range 256 times the number of rows, sorts
   them and sends every owner of a part of that range its share.  Sorted numbers lie close together,
   so a Golomb code stores their gaps in about 27 bits each at any corpus size, and a number that a
   task has many times travels once.
2. *Mark.*  An owner answers each list with a bitmap: which of its numbers another list has too.
3. *Verify.*  Only texts behind marked numbers are shuffled; Spark groups them by their bytes.  About
   one text in 256 comes along by chance and drops out here.

A text counts after every run of white space in it has become one space.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.documents import documents
from landfall.session import stage

LIST = 1 << 18  # most texts behind one list
_HEADER = struct.Struct("<IBQ")  # numbers, bits of a remainder, bits of the unary part


def golomb_encode(values: np.ndarray, span: int) -> bytes:
    """Distinct numbers below ``span`` in ascending order, as gaps: quotients in unary, then remainders."""
    low = max(0, int(np.log2(max(1.0, 0.69 * span / max(1, len(values))))))
    gaps = np.diff(values, prepend=-1) - 1
    ends = np.cumsum((gaps >> low) + 1)
    size = int(ends[-1]) if len(ends) else 0
    unary = np.zeros(size, np.uint8)
    unary[ends - 1] = 1
    rest = ((gaps[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    return _HEADER.pack(len(values), low, size) + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The numbers behind ``golomb_encode``."""
    count, low, size = _HEADER.unpack_from(coded)
    bits = np.frombuffer(coded, np.uint8, offset=_HEADER.size)
    ends = np.flatnonzero(np.unpackbits(bits[:(size + 7) // 8], count=size))
    rest = np.unpackbits(bits[(size + 7) // 8:], count=count * low).reshape(count, low)
    gaps = (np.diff(ends, prepend=-1) - 1 << low) + rest @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum(gaps + 1) - 1


def normalized(text: Column) -> Column:
    """A text with each run of spaces and U+0009 to U+000D as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def fingerprint_lists(places: DataFrame, span: int) -> DataFrame:
    """One row for each list a task sends: ``owner``, ``list``, ``coded``, and the ``counts`` it keeps.

    ``places`` has one column, the number of each text.  An owner holds ``span`` numbers.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch.column(0).to_numpy())
                held += len(waiting[-1])
            if held >= LIST or (batch is None and held):
                values, counts = np.unique(np.concatenate(waiting), return_counts=True)
                owner = values // span
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                shares = [(int(owner[a]), number, golomb_encode(values[a:b] - owner[a] * span, span),
                           counts[a:b].astype("<u4").tobytes()) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*shares))], ["owner", "list", "coded", "counts"])
                waiting, held, number = [], 0, number + 1

    return places.mapInArrow(send, "owner long, list long, coded binary, counts binary")


def mark_shared(lists: DataFrame) -> DataFrame:
    """The owners' answers: ``owner``, ``list`` and ``shared``, a bit for each number that another list has too."""

    def mark(rows: pa.Table) -> pa.Table:
        found = [golomb_decode(coded) for coded in rows.column("coded").to_pylist()]
        _, back, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        shared = np.split(counts[back] > 1, np.cumsum([len(f) for f in found])[:-1])
        return rows.select(["owner", "list"]).append_column("shared", pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()))

    return lists.select("owner", "list", "coded").groupBy("owner").applyInArrow(mark, "owner long, list long, shared binary")


def repeated_places(places: DataFrame, span: int) -> DataFrame:
    """``place`` and ``members`` of every number that more than one text has."""
    lists = stage(places.sparkSession, fingerprint_lists(places, span), "copies-lists")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, coded, counts, shared in zip(*(batch.column(c).to_pylist() for c in ("owner", "coded", "counts", "shared"))):
                counts = np.frombuffer(counts, "<u4").astype(np.int64)
                hit = (np.unpackbits(np.frombuffer(shared, np.uint8), count=len(counts)) > 0) | (counts > 1)
                yield pa.RecordBatch.from_arrays([pa.array(golomb_decode(coded)[hit] + owner * span), pa.array(counts[hit])],
                                                 ["place", "members"])

    answered = lists.join(mark_shared(lists), ["owner", "list"]).select("owner", "coded", "counts", "shared")
    return answered.mapInArrow(pick, "place long, members long").groupBy("place").agg(F.sum("members").alias("members"))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` left-joined with ``groups``, which holds one row per ``key`` and its number of ``members``.

    Groups with over a thousandth of all ``total`` rows, at most a thousand of them, are broadcast, so no
    task gets all rows of a large group.  Spark joins the others as their size allows.
    """
    values = [c for c in groups.columns if c != key]
    large = F.col("members") * 1000 > total
    hot = groups.where(large).select(key, *(F.col(c).alias(f"hot_{c}") for c in values))
    rest = groups.where(~large).withColumn("salt", F.lit(0))
    salt = F.when(F.col("hot_members").isNotNull(), 1 + F.pmod(F.monotonically_increasing_id(), F.lit(9973))).otherwise(0)
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("salt", salt.cast("int")).join(rest, [key, "salt"], "left")
    return joined.select(*rows.columns, *(F.coalesce(f"hot_{c}", c).alias(c) for c in values))


def mark_copies(docs: DataFrame, least_owners: int = 32, per_owner: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal if they are the same bytes after normalisation; null counts as empty.  Of equal texts
    the row with the least ``doc_id`` stays, which the others name as ``keep_id``.  A row without an id
    stays only if no equal text has one.  Of repeated rows with the same id and text, one stays.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"], normalized(docs["text"]).alias("plain"))
    total = docs.count()
    wide = 256 * max(1, total)
    place = F.pmod(F.xxhash64("plain"), F.lit(wide))
    rows = stage(spark, texts.select("doc_id", F.monotonically_increasing_id().alias("row"), place.alias("place"),
                                     F.unhex(F.sha2("plain", 256)).alias("digest")), "copies-rows")
    owners = max(least_owners, -(-total // per_owner))
    suspects = stage(spark, repeated_places(rows.select("place"), -(-wide // owners)), "copies-places")
    equal = (attach_groups(texts.select("plain", place.alias("place")), suspects, "place", total).where("members is not null")
             .groupBy("plain").agg(F.count("*").alias("members")).where("members > 1")
             .select(F.unhex(F.sha2("plain", 256)).alias("digest"), "members"))
    equal = stage(spark, equal, "copies-equal")
    first = (attach_groups(rows.drop("place"), equal, "digest", total).where("members is not null")
             .groupBy("digest").agg(F.first("members").alias("members"), F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")).alias("first")))
    found = attach_groups(rows.drop("place"), stage(spark, first, "copies-first"), "digest", total)
    return found.select("doc_id", F.when(F.isnull("members"), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                        F.coalesce("members", F.lit(1)).alias("group_size"),
                        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of which, and which one of them stays."""
    return mark_copies(documents(spark, folder))
