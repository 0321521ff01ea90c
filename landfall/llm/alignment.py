"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A text is encoded by a byte-level BPE and by a SentencePiece model.  Where a token of both ends at the same
byte, the text can be cut, which leaves groups of tokens that cover the same bytes.  The cuts are found by
dividing: look up the end in the middle of an interval among the other tokenizer's ends, or else the
nearest common one, and go on with both halves.  An interval without a common end inside is a group.  All
intervals of a batch are divided at once.

The two tokens at a cut are linked.  How often the corpus links two ids is looked up once for each batch of
texts, not for each text, so few rows are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.arrays import slices
from landfall.llm.documents import documents
from landfall.session import stage

#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def nearest_common(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval, the place nearest its middle, from ``low`` and below ``high``, whose value in ``a`` is also in ``b``; else -1."""
    middle, found = (low + high - 1) // 2, np.full(len(low), -1)
    waiting, steps = np.arange(len(low)), np.array([0])
    while len(waiting):
        at = middle[waiting, None] + steps
        within = (at >= low[waiting, None]) & (at < high[waiting, None])
        end = a[np.where(within, at, low[waiting, None])]
        hit = within & (b[np.minimum(np.searchsorted(b, end), len(b) - 1)] == end)
        which = hit.argmax(1)
        ok = hit[np.arange(len(hit)), which]
        found[waiting[ok]] = at[ok, which[ok]]
        waiting = waiting[~ok & within.any(1)]
        reach = np.abs(steps).max() + 1
        farther = np.arange(reach, 2 * reach)
        steps = np.stack([-farther, farther], 1).ravel()
    return found


def common_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places in ``a`` whose token end is also one in ``b``.

    Both hold the ends of all tokens in ascending order; ``last`` has the place of each text's last token in ``a``.
    """
    cuts, low, high = [last], np.append(0, last[:-1] + 1), last
    while len(low):
        inner = high > low
        low, high = low[inner], high[inner]
        cut = nearest_common(a, b, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        cuts.append(cut)
        # Both halves of an interval stay side by side, so that look-ups go through the ends in order.
        low, high = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
    return np.sort(np.concatenate(cuts))


class TokenBytes:
    """The bytes of every id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.repeat(self.begin[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())]


class Aligner:
    """Two tokenizers, read from the JSON text of the one and the model of the other.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a fifth of the time if ids follow the order of merges.
    It refuses very long runs of white space, which go to ``tokenizers``.
    """

    def __init__(self, definition: str, model: bytes):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        read = json.loads(definition)
        special = {t["content"] for t in read["added_tokens"]}
        vocabulary = {t: k for t, k in read["model"]["vocab"].items() if t not in special}
        entries = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            entries[k] = bytes(byte[c] for c in token)
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in read["model"]["merges"]]
        self.a = None
        if merged == sorted(merged) and read["pre_tokenizer"]["type"] == "ByteLevel":
            self.a = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks={t: k for k, t in enumerate(entries) if t}, special_tokens={})
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_a = TokenBytes(entries)
        self.bytes_b = TokenBytes([bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)])

    def encode_a(self, text: str) -> list[int]:
        try:
            if self.a:
                return self.a.encode_ordinary(text)
        except ValueError:
            pass
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by both tokenizers, the number of each per text, and which texts both give back byte by byte.

        A text that one of them changes has no tokens, nor has an empty one.
        """
        spaced = [" " + t for t in texts]
        found = ([self.encode_a(t) for t in spaced], self.b.encode(texts, num_threads=1))
        size = np.array([len(t.encode()) for t in spaced], np.int64)
        data = np.frombuffer("".join(spaced).encode(), np.uint8)
        good = np.array([t != "" for t in texts], bool)
        ids, counts = [], []
        for own, table in zip(found, (self.bytes_a, self.bytes_b)):
            flat = np.fromiter(chain.from_iterable(own), np.int64, sum(map(len, own)))
            count = np.array([len(text) for text in own], np.int64)
            owner = np.repeat(np.arange(len(texts)), count)
            good &= np.bincount(owner, table.size[flat], len(texts)).astype(np.int64) == size
            ids.append(flat)
            counts.append(count)
        for flat, count, table in zip(ids, counts, (self.bytes_a, self.bytes_b)):
            part = np.repeat(good, size)
            same = table.join(flat[np.repeat(good, count)]) == data[part]
            wrong = np.repeat(np.arange(len(texts)), size)[part][~same]
            good[wrong] = False
        return *(flat[np.repeat(good, count)] for flat, count in zip(ids, counts)), *(np.where(good, c, 0) for c in counts), good


@cache
def _decimals(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below ``limit``, padded, and how many each has."""
    numbers = [str(k).encode() for k in range(limit)]
    width = len(numbers[-1]) + 1
    return np.frombuffer(b"".join(n.ljust(width) for n in numbers), np.uint8).reshape(-1, width), np.array([len(n) for n in numbers])


def _written(ids: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids as bytes, each followed by its byte in ``ends``, and where each one stops."""
    digits, size = _decimals(limit)
    table, size = digits[ids], size[ids]
    table[np.arange(len(ids)), size] = ends
    return table[np.arange(table.shape[1]) <= size[:, None]], np.cumsum(size + 1)


def align_batch(aligner: Aligner, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
    """Figures for each text (``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``), and the linked ids of all texts in order."""
    a, b, n_a, n_b, good = aligner.encode(texts)
    digest, groups = [""] * len(texts), np.zeros(len(texts), np.int64)
    cut_a = cut_b = np.zeros(0, np.int64)
    if good.any():
        end_a, end_b = np.cumsum(aligner.bytes_a.size[a]), np.cumsum(aligner.bytes_b.size[b])
        last = np.cumsum(n_a[good]) - 1
        cut_a = common_cuts(end_a, end_b, last)
        cut_b = np.searchsorted(end_b, end_a[cut_a])
        # In writing, each group has its tokens of the first tokenizer, then those of the second.
        size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        ids, ends = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(cut_b + 1 - size_b, size_a)] = a
        ids[np.arange(len(b)) + np.repeat(cut_a + 1, size_b)] = b
        ends[cut_a + cut_b + 1 - size_b] = ord("|")
        ends[cut_a + cut_b + 1] = ord(";")
        written, stop = _written(ids, ends, max(len(aligner.bytes_a.size), len(aligner.bytes_b.size)))
        stop = np.append(0, stop[np.cumsum((n_a + n_b)[good]) - 1])
        for k, first, after in zip(np.flatnonzero(good).tolist(), stop, stop[1:]):
            digest[k] = hashlib.sha256(written[first:after - 1]).hexdigest()
        groups[good] = np.diff(np.searchsorted(cut_a, last), prepend=-1)
    return {"n_a": n_a, "n_b": n_b, "n_groups": groups, "groups_sha256": digest}, a[cut_a], b[cut_b]


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """How the tokens of a ``tokenizers`` file and of a SentencePiece model line up in every row's text.

    Columns: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the token that
    the corpus links most often with this one of the second tokenizer; ties count), ``count_sum`` (how often the
    corpus has the text's links, summed) and ``groups_sha256`` (of the ids written as ``a1,a2|b1;a3|b2,b3``).

    Special tokens are plain text.  Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows count each.
    """
    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    with open(vocabulary_file, encoding="utf-8") as vocabulary, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((vocabulary.read(), model.read()))
    own = ["n_a", "n_b", "n_groups", "groups_sha256"]
    names = ["doc_id", *own, "batch", "links", "pairs", "counts"]
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "batch long, links binary, pairs binary, counts binary")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches), number):
            figures, a, b = align_batch(aligner, [t or "" for t in batch.column("text").to_pylist()])
            pairs, back, counts = np.unique(a << 32 | b, return_inverse=True, return_counts=True)
            stops = np.cumsum(figures["n_groups"])
            links = [part.astype("<i4").tobytes() for part in np.split(back, stops[:-1])]
            rest = [None] * (len(batch) - 1)  # the batch's pairs stand in its first row
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(figures[c]) for c in own), pa.array([number] * len(batch)), pa.array(links, pa.binary()),
                 pa.array([pairs.tobytes(), *rest], pa.binary()), pa.array([counts.astype(np.int64).tobytes(), *rest], pa.binary())], names)

    aligned = stage(docs.sparkSession, rows.mapInArrow(align, schema), "aligned")
    return count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` by the corpus-wide count of each linked pair of ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, counts in zip(*(batch.column(c).to_pylist() for c in ("batch", "pairs", "counts"))):
                pairs = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), number)), pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs),
                                                  pa.array(np.frombuffer(counts, np.int64))], ["batch", "place", "pair", "n"])

    pairs = aligned.where("pairs is not null").select("batch", "pairs", "counts").mapInArrow(unpack, "batch long, place int, pair long, n long")
    totals = stage(aligned.sparkSession, pairs.groupBy("pair").agg(F.sum("n").alias("total")), "links").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    rated = stage(aligned.sparkSession, totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best")), "links-rated")
    known = pairs.drop("n").join(rated, "pair").drop("pair")
    figures = aligned.drop("pairs", "counts")
    schema = figures.drop("batch", "links").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema

    def add(rows: pa.Table, known: pa.Table) -> pa.Table:
        total, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        place = known.column("place").to_numpy()
        total[place], best[place] = known.column("total").to_numpy(), known.column("best").to_numpy()
        links = rows.column("links").to_pylist()
        flat = np.frombuffer(b"".join(links), "<i4")
        stops = np.cumsum([0, *(len(own) // 4 for own in links)])
        sums = [np.diff(np.append(0, np.cumsum(values[flat]))[stops]) for values in (best, total)]
        return rows.drop_columns(["batch", "links"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return figures.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(add, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The alignment of the byte-level BPE and the SentencePiece vocabulary over the ``documents`` table."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
