"""Removal of passages that repeat an earlier document.

A passage counts as repeated from ``WINDOW`` words on.  The words of every document are cut into
blocks of ``BLOCK`` words that do not overlap; these are the anchors.  ``BLOCK`` is chosen so that
every window holds exactly one whole anchor of its document.

1. *Probe.*  Every run of ``BLOCK`` words is looked up among the anchors of earlier documents.
2. *Extend.*  Both documents of a hit compare the windows around it, which widens the hit word by
   word as long as the texts agree.  Windows that overlap join to maximal repeats.
3. *Remove.*  The words of those repeats go from the later document.

Hashes are dealt out by value, and each part reads its documents in the order of their ids.  A part
holds an anchor or window once, however many documents share it, so a passage in a third of all
documents costs no more memory than any other.  No pairs of documents are formed: an anchor names
only its first document, as every later one that has it is itself a hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import Texts, covered, inside, slices, windows
from landfall.llm.documents import documents

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
# Bytes of each hash that travel; the part stands for more.  A false match of two blocks only costs
# a comparison of windows.
_BLOCK_BYTES, _WINDOW_BYTES = 4, 7
_BLOCK_SHIFT, _WINDOW_MASK = np.uint64(33), np.uint64((1 << (8 * _WINDOW_BYTES)) - 1)


def _pack(hashes: np.ndarray, ends: np.ndarray, width: int) -> pa.Array:
    """Binary values that hold the hashes between ``ends``, ``width`` bytes of each."""
    data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    offsets = np.append(0, ends * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpack(values: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in binary values, and the number in each value."""
    sizes = np.array([len(v) for v in values], np.int64) // width
    data = np.frombuffer(b"".join(values), np.uint8).reshape(-1, width)
    return np.pad(data, ((0, 0), (0, 8 - width))).view("<u8").ravel(), sizes


def _runs(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``width`` words within one text begins, and its hash."""
    hashes = windows(texts.hashes(), width)
    at = np.flatnonzero(inside(texts.first, width))
    return at, hashes[at]


def _dealt(ids: pa.Array, owner: np.ndarray, part: np.ndarray, hashes: np.ndarray, parts: int, width: int) -> pa.RecordBatch:
    """One row for each document and part, with the hashes that fall to it."""
    group = owner * parts + part.astype(np.int64)
    order = np.argsort(group, kind="stable")
    ends = np.flatnonzero(np.diff(group[order], append=-1)) + 1
    group = group[order[ends - 1]]
    return pa.RecordBatch.from_arrays([pa.array((group % parts).astype(np.int32)), ids.take(pa.array(group // parts)),
                                       _pack(hashes[order], ends, width)], ["part", "doc_id", "hashes"])


def _by_document(ids: pa.Array, hashes: np.ndarray, width: int) -> pa.RecordBatch:
    """One row for each document in ``ids``, which names the document of each hash."""
    coded = ids.dictionary_encode()
    code = coded.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    ends = np.cumsum(np.bincount(code, minlength=len(coded.dictionary)))
    return pa.RecordBatch.from_arrays([coded.dictionary, _pack(hashes[order], ends, width)], ["doc_id", "hashes"])


def _look_up(dealt: DataFrame, parts: int, index: Callable, width: int) -> DataFrame:
    """``doc_id`` and ``hashes`` that an ``index`` finds, one index for each part, read in the order of ids."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = None, None
        for batch in batches:
            numbers = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for a, b in zip(edges, edges[1:]):
                if b == a:
                    continue
                if numbers[a] != part:
                    part, seen = numbers[a], index()
                own = batch.slice(a, b - a)
                yield _by_document(*seen.find(own.column("doc_id"), *_unpack(own.column("hashes").to_pylist(), width)), width)

    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "doc_id")
    return (ordered.mapInArrow(find, ordered.drop("part").schema)
            .groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes")))


class Anchors:
    """The anchors of all documents before the present one, each with the first document that has it."""

    def __init__(self):
        self.keys = np.array([1 << 63], np.uint64)  # the last key is above all others
        self.first = np.array([None], object)  # None once the document is told

    def find(self, ids: pa.Array, blocks: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The blocks that are anchors of an earlier document, for both documents.

        The lowest bit of a block tells an anchor.  A document learns of its anchor when a later one
        meets it for the first time.
        """
        row = np.repeat(np.arange(len(sizes)), sizes)
        anchor, blocks = (blocks & np.uint64(1)).astype(bool), blocks >> np.uint64(1)
        keys, back = np.unique(blocks, return_inverse=True)
        first = np.full(len(keys), len(sizes))
        np.minimum.at(first, back[anchor], row[anchor])
        place = np.searchsorted(self.keys, keys)
        known = self.keys[place] == keys
        hit = known[back] | (row > first[back])
        met = np.zeros(len(keys), bool)
        met[back[hit]] = True

        old, new = np.flatnonzero(known & met), np.flatnonzero(~known & (first < len(sizes)))
        old = old[np.array([owner is not None for owner in self.first[place[old]]], bool)]
        told = self.first[place[old]].tolist()
        self.first[place[old]] = None
        owners = np.array([*ids.take(pa.array(first[new])).to_pylist(), None], object)[:-1]
        told += owners[met[new]].tolist()
        owners[met[new]] = None
        self.keys, self.first = np.insert(self.keys, place[new], keys[new]), np.insert(self.first, place[new], owners)
        return (pa.concat_arrays([ids.take(pa.array(row[hit])), pa.array(told, ids.type)]),
                np.concatenate([blocks[hit], keys[old], keys[new[met[new]]]]))


class SeenWindows:
    """The windows of all documents before the present one."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.doc, self.own = None, np.zeros(0, np.uint64)  # the latest document, which may go on

    def find(self, ids: pa.Array, hashes: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The windows that occur in an earlier document; ``ids`` are in order, one for each of ``sizes``."""
        again = self._repeated(ids.to_pylist(), hashes, sizes)
        return ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[again])), hashes[again]

    def _repeated(self, docs: list, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        changes = [k > 0 and docs[k] != docs[k - 1] for k in range(len(docs))]
        number = np.repeat(np.cumsum(changes) + (docs[0] != self.doc), sizes)
        hashes, number = np.append(self.own, hashes), np.append(np.zeros(len(self.own), np.int64), number)
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        result = known[back] | (number > number[first][back])
        last = number == (number[-1] if len(number) else 0)
        fresh = keys[~known & (number[first] < number[-1])] if len(number) else keys
        self.keys = np.insert(self.keys, np.searchsorted(self.keys, fresh), fresh)
        before, self.own, self.doc = len(self.own), np.unique(hashes[last]), docs[-1]
        return result[before:]


def _marked(texts: Texts, found: pa.Array, at: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """Which words begin a run whose hash was found for their document."""
    bounds = np.searchsorted(at, texts.first)
    marked = np.zeros(len(texts.start), bool)
    for k, packed in enumerate(found.to_pylist()):
        if packed:
            a, b = bounds[k], bounds[k + 1]
            marked[at[a:b][np.isin(hashes[a:b], _unpack(packed, width)[0])]] = True
    return marked


def anchor_hits(rows: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``hashes``: blocks that a document shares with an anchor of another one."""
    rows = rows.where("doc_id is not null")
    schema = rows.select(F.lit(0).alias("part"), "doc_id", F.lit(b"").alias("hashes")).schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            at, hashes = _runs(texts, BLOCK)
            owner = texts.owner()[at]
            anchor = (at - texts.first[owner]) % BLOCK == 0
            blocks = (hashes >> _BLOCK_SHIFT) * np.uint64(2) + anchor.astype(np.uint64)
            yield _dealt(batch.column("doc_id"), owner, hashes % np.uint64(parts), blocks, parts, _BLOCK_BYTES)

    return _look_up(rows.mapInArrow(deal, schema), parts, Anchors, _BLOCK_BYTES)


def repeated_windows(rows: DataFrame, hits: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``hashes``: the windows around ``hits`` that an earlier document has too."""
    near = rows.join(hits, "doc_id", "left")
    schema = rows.select(F.lit(0).alias("part"), "doc_id", F.lit(b"").alias("hashes")).schema

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(b.filter(pc.is_valid(b.column("hashes"))) for b in batches):
            texts = Texts(batch.column("text"))
            at, hashes = _runs(texts, BLOCK)
            total = np.append(0, np.cumsum(_marked(texts, batch.column("hashes"), at, hashes >> _BLOCK_SHIFT, _BLOCK_BYTES)))
            at, hashes = _runs(texts, WINDOW)
            around = total[at + WINDOW - BLOCK + 1] > total[at]
            at, hashes = at[around], hashes[around]
            yield _dealt(batch.column("doc_id"), texts.owner()[at], hashes % np.uint64(parts), hashes, parts, _WINDOW_BYTES)

    return _look_up(near.mapInArrow(deal, schema), parts, SeenWindows, _WINDOW_BYTES)


def remove_repeats(docs: DataFrame, words_per_part: int = 4_000_000, least_parts: int = 32) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of every row.

    A word goes if it lies in a run of 13 words that also occurs in a document with a smaller id.
    What is repeated is judged on the texts as they come.  Null texts have no words; rows without an
    id are compared with none; rows that share an id count as one document.
    """
    size = docs.agg(F.sum(F.octet_length(docs["text"].cast("string")))).first()[0] or 0
    parts = max(least_parts, 1 + size // (6 * words_per_part))
    # Both joins deal the same rows by the same key, so Spark shuffles the texts once.
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    found = rows.join(repeated_windows(rows, anchor_hits(rows, parts), parts), "doc_id", "left")
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            at, hashes = _runs(texts, WINDOW)
            marked = _marked(texts, batch.column("hashes"), at, hashes & _WINDOW_MASK, _WINDOW_BYTES)
            gone = covered(np.flatnonzero(marked), WINDOW, len(marked))
            total = np.append(0, np.cumsum(gone))
            removed = total[texts.first[1:]] - total[texts.first[:-1]]
            kept = [_kept(texts, k, gone) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts.words), pa.array(removed), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return found.mapInArrow(remove, schema)


def _kept(texts: Texts, k: int, gone: np.ndarray) -> str:
    words = texts.data[texts.begin[k]:texts.end[k]].tobytes().split()
    left = gone[texts.first[k]:texts.first[k + 1]]
    return b" ".join(words if not left.any() else [w for w, out in zip(words, left.tolist()) if not out]).decode()


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed, kept_sha256."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
