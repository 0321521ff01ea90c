"""Document fingerprints: MinHash signatures of word shingles.

A signature holds, for each of ``PERMUTATIONS`` universal hash functions, the least value over
a text's five-word shingles.  Two texts agree in one place with a probability equal to the
Jaccard similarity of their shingle sets, so the share of equal places estimates it.  The
fingerprint keeps the low byte of each place, as hex digits.

``near_duplicates`` finds the texts that are alike.  Signatures are cut into bands, and texts that
agree in a whole band are filed together; two texts with a similarity of 0.8 share a file in all but
one of seventy cases, and with 0.9 in all but one of a hundred thousand.  Within a file the similarity is computed from the shingle sets.  Most texts share
no band with any other.  Which bands are shared is found first, by an exchange of compressed numbers, so
that only the texts behind them are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import Texts, inside, mix, slices, windows
from landfall.llm.copies import repeated_places
from landfall.llm.documents import few
from landfall.operators.graph import connected_components
from landfall.session import stage

PERMUTATIONS = 256
SHINGLE = 5
BAND, BANDS = 7, 18  # places of a signature in each band, and how many bands texts are filed by

_random = np.random.default_rng(20_240_601)
_FACTOR = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles and their number per text.

    A text with fewer words than a shingle has one, of all its words; one without words has none.
    """
    hashes = texts.hashes()
    long = texts.words >= SHINGLE
    at = np.flatnonzero(inside(texts.first, SHINGLE))
    full = windows(hashes, SHINGLE)[at]
    brief = np.flatnonzero((texts.words > 0) & ~long)
    single = np.array([windows(hashes[texts.first[k]:texts.first[k + 1]], texts.words[k])[0] for k in brief], np.uint64)
    where = np.append(at, texts.first[brief])
    order = np.argsort(where, kind="stable")
    return np.append(full, single)[order], np.where(long, texts.words - SHINGLE + 1, np.minimum(texts.words, 1))


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 32-bit values per text; all bits are set if it has no word."""
    return _least_hashes(*shingles(Texts(column)))


def _least_hashes(values: np.ndarray, count: np.ndarray, places: int = PERMUTATIONS) -> np.ndarray:
    result = np.full((len(count), places), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(count)
    if not len(filled):
        return result
    begin = np.cumsum(count[filled]) - count[filled]
    for k in range(places):
        result[filled, k] = np.minimum.reduceat((values * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32), begin)
    return result


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows.astype(np.uint8)], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two arrays of signatures."""
    return (a == b).mean(1)


def fingerprint_texts(rows: DataFrame, names: Mapping[str, str], compare: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints.

    ``names`` maps new fingerprint columns to the text columns they are made from; ``compare`` maps
    new columns to two text columns whose likeness (0 to 1) they hold.  All columns that are not
    text columns here are kept.  Null texts count as empty; two empty texts are alike.
    """
    used = list(dict.fromkeys([*names.values(), *(c for pair in compare.values() for c in pair)]))
    kept = [c for c in rows.columns if c not in used]
    plain = rows.select(*(rows[c] for c in kept), *(rows[c].cast("string").alias(c) for c in used))
    schema = plain.select(*kept, *(F.lit("").alias(n) for n in names), *(F.lit(0.0).alias(n) for n in compare)).schema

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, used[0], 500_000):
            found = {c: signatures(batch.column(c)) for c in used}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(_hex(found[c]) for c in names.values()),
                 *(pa.array(likeness(found[a], found[b])) for a, b in compare.values())], [*kept, *names, *compare])

    return plain.mapInArrow(fingerprint, schema)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A 64-bit key for every band of each signature; bands in different places never share one."""
    places = found[:, :BANDS * BAND].astype(np.uint64).reshape(len(found), BANDS, BAND)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), places.shape[:2])
    for k in range(BAND):
        keys = mix(keys * _FACTOR[0] + places[:, :, k])
    return keys


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a digest of the shingle set), ``bands`` (keys) and ``shingles`` (sorted hashes, packed) of every row."""
    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, node binary, bands array<long>, shingles binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=500_000):
            values, count = shingles(Texts(batch.column("text")))
            keys = band_keys(_least_hashes(values, count, BANDS * BAND)).view(np.int64)
            sets = [np.unique(own) for own in np.split(values, np.cumsum(count)[:-1])]
            nodes = [hashlib.md5(own.tobytes()).digest() for own in sets]
            packed = [np.unique((own >> np.uint64(32)).astype("<u4")).tobytes() for own in sets]  # half of each hash tells shingles apart
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes), pa.array(list(keys), pa.list_(pa.int64())),
                                              pa.array(packed, pa.binary())], ["doc_id", "node", "bands", "shingles"])

    return rows.mapInArrow(sketch, schema)


def similar_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets with at least this Jaccard similarity; connected sets are not compared again."""
    size = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        rest = np.arange(k + 1, len(sets))
        rest = rest[(group[rest] != group[k]) & (np.minimum(size[rest], size[k]) >= similarity * np.maximum(size[rest], size[k]))]
        common = np.array([len(np.intersect1d(sets[k], sets[j], assume_unique=True)) for j in rest], np.int64)
        near = rest[common / np.maximum(size[k] + size[rest] - common, 1) >= similarity]
        links += [(k, int(j)) for j in near]
        group[np.isin(group, group[near])] = group[k]
    return links


def link_sets(sets: DataFrame, similarity: float, tile: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of similar sets, enough to connect all of them.

    ``sets`` holds ``node``, ``bands`` and ``shingles``, each node once.  Of files with the same members
    one is compared.  Files of more than ``tile`` shingles are dealt out as pairs of tiles.
    """
    filed = sets.select("node", (F.octet_length("shingles") / 4).cast("long").alias("size"), F.explode("bands").alias("file"))
    files = (filed.groupBy("file")
             .agg(F.count("node").alias("members"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                  F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .where("members > 1").groupBy("members", "size", "x", "y").agg(F.min("file").alias("file")))
    tiles = F.greatest(F.ceil(F.col("size") / tile), F.lit(1)).cast("int")
    dealt = (filed.select("node", "file").join(files.select("file", tiles.alias("tiles")), "file")
             .withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .select("node", "own", "file", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "node"))

    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_pylist()
        links = similar_sets([np.frombuffer(v, "<u4") for v in rows.column("shingles").to_pylist()], similarity)
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.string()),
                         "b": pa.array([nodes[b] for _, b in links], pa.string())})

    return dealt.join(sets.select("node", "shingles"), "node").groupBy("tile").applyInArrow(compare, "a string, b string")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``component_id`` of the rows that may be like another; all others are alone."""
    spark, total = docs.sparkSession, docs.count()
    rows = stage(spark, shingle_sets(docs).drop("shingles"), "minhash").withColumn("node", F.hex("node"))
    wide = 256 * BANDS * max(1, total)
    place = F.pmod("band", F.lit(wide)).alias("place")
    shared = stage(spark, repeated_places(rows.select(F.explode("bands").alias("band")).select(place), -(-wide // max(32, total // 60_000))), "shared-bands")
    filed = stage(spark, rows.select("doc_id", "node", F.explode("bands").alias("band")).withColumn("place", place)
                  .join(few(shared.select("place")), "place").select("doc_id", "node", "band"), "filed")

    members = filed.select("doc_id", "node").distinct()
    nodes = stage(spark, members.groupBy("node").agg(F.min("doc_id").alias("least")), "minhash-nodes")
    entries = filed.select("node", "band").distinct()
    mixed = entries.groupBy("band").agg(F.count("*").alias("nodes")).where("nodes > 1").select("band")
    compared = stage(spark, entries.join(mixed, "band").groupBy("node").agg(F.collect_list("band").alias("bands"))
                     .join(nodes, "node").select("node", "bands", F.col("least").alias("doc_id")), "minhash-compared")
    chosen = shingle_sets(docs.join(few(compared.select("doc_id")), "doc_id", "left_semi")).select(F.hex("node").alias("node"), "shingles")
    sets = stage(spark, chosen.join(few(compared.select("node", "bands"), 100_000), "node"), "minhash-sets")

    parts = connected_components(link_sets(sets, similarity).where("a != b"))
    joined = stage(spark, nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")), "minhash-components")
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return (members.join(joined.select("node", "component"), "node").join(least, "component")
            .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))


def with_components(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``component_id`` that ``near_duplicate_groups`` found, or else their own ``doc_id``."""
    known = stage(rows.sparkSession, groups.where("component_id != doc_id"), "near-duplicates")
    return rows.join(few(known), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``component_id`` of every row.

    ``component_id`` is the least ``doc_id`` reachable over texts whose sets of five-word shingles have
    at least this Jaccard similarity.  Null texts count as empty; texts without words are alike.  Rows
    without an id count for none but their own.  Texts with equal sets are compared as one.
    """
    return with_components(docs.select("doc_id"), near_duplicate_groups(docs, similarity))
