"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles.
Fingerprints within ``max_bits`` of each other are found in three steps:

1. The fingerprint is cut into blocks, more than ``max_bits`` of them.  Two fingerprints that
   are close agree on some choice of the blocks that differing bits can't reach, so each
   fingerprint is filed under every such choice.
2. Within a file, a table holds every fingerprint's distance to fixed reference fingerprints.
   By the triangle inequality, a pair whose distances to any reference differ by more than
   ``max_bits`` is no match.
3. Surviving pairs are compared bit by bit.

Equal fingerprints count once, and a task returns only as many links as keep its matches
connected, never all pairs.  Large files are split into tiles that are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import Texts, slices
from landfall.llm.documents import documents, spare_name
from landfall.operators.graph import connected_components
from landfall.session import stage

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32

#: Fingerprints to which distances are tabled: alternating runs of 1, 2, 4, ... bits and their sums.
REFERENCES = np.array([0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
                       0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6666666666666666, 0x5A5A5A5A5A5A5A5A,
                       0x3C3C3C3C3C3C3C3C, 0x55AA55AA55AA55AA, 0x33CC33CC33CC33CC, 0x0FF00FF00FF00FF0], np.uint64)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(buffer: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every byte span of ``buffer``, which ends in at least 8 bytes of padding."""
    lanes = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))
    seed = np.uint64(seed)
    h = np.full(len(start), seed + _P5)
    at, left = start.copy(), size.copy()
    rows = np.flatnonzero(size >= 32)
    if len(rows):
        with np.errstate(over="ignore"):
            v = [np.full(len(rows), x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
        live = np.arange(len(rows))
        while len(live):
            own = rows[live]
            for k in range(4):
                v[k][live] = _turn(v[k][live] + lanes[at[own] + 8 * k] * _P2, 31) * _P1
            at[own] += 32
            left[own] -= 32
            live = live[left[own] >= 32]
        total = _turn(v[0], 1) + _turn(v[1], 7) + _turn(v[2], 12) + _turn(v[3], 18)
        for x in v:
            total = (total ^ (_turn(x * _P2, 31) * _P1)) * _P1 + _P4
        h[rows] = total
    h += size.astype(np.uint64)
    for _ in range(3):
        rows = np.flatnonzero(left >= 8)
        h[rows] = _turn(h[rows] ^ (_turn(lanes[at[rows]] * _P2, 31) * _P1), 27) * _P1 + _P4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    h[rows] = _turn(h[rows] ^ ((lanes[at[rows]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    at[rows] += 4
    left[rows] -= 4
    for _ in range(3):
        rows = np.flatnonzero(left > 0)
        h[rows] = _turn(h[rows] ^ (buffer[at[rows]].astype(np.uint64) * _P5), 11) * _P1
        at[rows] += 1
        left[rows] -= 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """The SimHash of each text; A to Z count as lower case, and a text without words gets 0."""
    raw = texts.data[:-8]
    kept = ~texts.space | np.append(False, ~texts.space[:-1])  # words with one space behind each
    flat = np.append(np.where(texts.space[kept], 32, _UPPER[raw[kept]]).astype(np.uint8), np.zeros(8, np.uint8))
    start = np.cumsum(texts.size + 1) - texts.size - 1
    count = np.where(texts.words > 0, np.maximum(texts.words - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    before = np.append(0, np.cumsum(count))
    head = texts.first[owner] + np.arange(before[-1]) - before[owner]
    tail = np.minimum(head + shingle, texts.first[owner + 1]) - 1
    size = start[tail] + texts.size[tail] - start[head]
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(count)
    votes = np.zeros((len(texts), 64), np.int64)
    for first in range(0, len(head), 1 << 18):  # so that a very long text needs no more memory
        part = slice(first, first + (1 << 18))
        bits = np.unpackbits(xxh64(flat, start[head[part]], size[part]).view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        own = owner[part]
        begin = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[begin]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
    major = 2 * votes[filled] > count[filled, None]
    result[filled] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return result


def simhash(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row's whole text; a null text counts as empty."""
    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = fingerprints(Texts(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return rows.mapInArrow(hash_texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(max_bits: int, fingerprints: int, most_per_file: int = 2_000) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under one of them.

    More fingerprints are filed under longer keys, so that files of unrelated ones stay small.
    """
    blocks = max_bits + 1
    while fingerprints > most_per_file << (64 * (blocks - max_bits) // blocks) and blocks < max_bits + 5:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``n`` nodes to the least node it is connected with."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b, low[a], low[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == low).all():
            linked = np.flatnonzero(low < np.arange(n))
            return linked, low[linked]
        low = new


def close_pairs(group: np.ndarray, prints: np.ndarray, max_bits: int,
                most_pairs: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` in the same group; equal groups are adjacent."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    found, held = [(np.zeros(0, np.int64),) * 2], 0
    left, shift = np.arange(len(prints)), 1
    while len(left):
        left = left[left + shift < len(prints)]
        left = left[group[left] == group[left + shift]]
        near = left
        for distances in table.T:
            near = near[np.abs(distances[near] - distances[near + shift]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + shift]) <= max_bits]
        found.append((near, near + shift))
        held += len(near)
        if held > most_pairs:
            found = [_spanning(*map(np.concatenate, zip(*found)), len(prints))]
            held = 0
        shift += 1
    return _spanning(*map(np.concatenate, zip(*found)), len(prints))


def link_fingerprints(prints: DataFrame, max_bits: int, tile: int = 1_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Files of more than ``tile`` fingerprints are dealt out as pairs of tiles.
    """
    filed = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)), F.lit(k))
        for k, mask in enumerate(block_masks(max_bits, prints.count()))))).alias("file"))
    sizes = filed.groupBy("file").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    dealt = (filed.join(sizes, "file").withColumn("own", own)
             .select("fingerprint", "own", "file", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                group = np.append(group, batch.column("tile").to_numpy())
                values = np.append(values, batch.column("fingerprint").to_numpy().view(np.uint64))
                whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last tile may go on
            else:
                whole = len(group)
            a, b = close_pairs(group[:whole], values[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))],
                                             ["a", "b"])
            group, values = group[whole:], values[whole:]

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the least ``doc_id`` that links of at most ``max_bits`` differing bits lead to;
    rows without an id count for none but their own.  Texts without words have fingerprint 0.
    """
    spark = docs.sparkSession
    hashed = stage(spark, simhash(docs, shingle), "simhash")
    prints = stage(spark, hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    parts = connected_components(link_fingerprints(prints, max_bits))
    joined = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    members = joined.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_simhashes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the least ``doc_id``.

    Rows without a doc_id come after those with one; among rows with the same, a hash of the text decides.
    """
    key, number = spare_name(docs.columns, "key"), spare_name(docs.columns, "copy")
    named = docs.withColumn(key, F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("name"),
                                          F.md5(docs["text"].cast("string")).alias("hash")))
    first = (near_duplicates(named.select(F.col(key).alias("doc_id"), "text"), shingle, max_bits)
             .where("doc_id = component_id").select(F.col("doc_id").alias(key)))
    others = F.struct(*(c for c in docs.columns if c != "text")).cast("string")
    once = Window.partitionBy(key).orderBy(others)
    kept = named.join(first, key, "left_semi").withColumn(number, F.row_number().over(once)).where(F.col(number) == 1)
    return kept.select(docs.columns)
