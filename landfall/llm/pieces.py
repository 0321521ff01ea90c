"""SentencePiece encoding and decoding of texts of any length.

A BPE encoding is the only way to cut a text into pieces so that no two neighbours would
merge differently on their own.  Give every cut that keeps this rule the score 0 and every
other one minus infinity: the encoding is then the best path, and a long text can be solved in
parts.  A text is split into chunks of fixed length.  For each chunk, a transfer matrix tells
which piece across its right border can follow which piece across its left border.  Max-plus
products of the matrices are associative; they settle the piece at every border, and each chunk
is then encoded by itself.

Shorter texts are a single chunk without borders and are encoded directly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import slices
from landfall.llm.documents import documents
from landfall.session import stage

MARK = "▁"  # stands for a space within pieces
State = tuple[str, int]  # a piece, and how many characters of it lie behind the border


class Pieces:
    """A SentencePiece BPE model without text normalisation, whose pieces hold spaces only in front."""

    def __init__(self, model: bytes):
        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [k for k in range(p.get_piece_size()) if not (p.is_control(k) or p.is_unknown(k) or p.is_byte(k) or p.is_unused(k))]
        self.ids = {p.id_to_piece(k): k for k in plain}
        self.scores = {p.id_to_piece(k): p.get_score(k) for k in plain}
        self.longest = max(map(len, self.ids))
        self.known: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left``; an empty ``left`` is a place where a piece always ends."""
        if (left, right) not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            self.known[left, right] = self.merge(left + right) == [x for x in (left, right) if x]
        return self.known[left, right]

    def steps(self, text: str, at: int, last: str) -> Iterator[str]:
        for size in range(1, min(self.longest, len(text) - at) + 1):
            piece = text[at:at + size]
            if (size == 1 or piece in self.ids) and self.fits(last, piece):
                yield piece

    def crossing(self, text: str, border: int) -> list[State]:
        """All pieces that could begin before ``border`` and end at or behind it."""
        spans = ((a, b) for a in range(max(0, border - self.longest), border)
                 for b in range(border, min(len(text), a + self.longest) + 1))
        return [(text[a:b], b - border) for a, b in spans if (b - a == 1 or text[a:b] in self.ids) and self.fits("", text[a:b])]

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]


def _borders(text: str, first: int, last: int) -> tuple[int, int] | None:
    """The first and last place in the range where a space follows another character: a piece ends there for certain."""
    at = text.find(MARK, max(first, 1), last)
    while at > 0 and text[at - 1] == MARK:
        at = text.find(MARK, at + 1, last)
    if at < 1:
        return None
    end = text.rfind(MARK, at, last)
    while text[end - 1] == MARK:
        end = text.rfind(MARK, at, end)
    return at, end


def _reach(pieces: Pieces, text: str, start: dict[State, int], stop: int) -> dict[State, int]:
    """From pieces ending at a position to those that reach ``stop``; each carries a set of origins as bits."""
    open_, done = dict(start), {}
    while open_:
        at = min(end for _, end in open_)
        for state in [s for s in open_ if s[1] == at]:
            origins = open_.pop(state)
            if at >= stop:
                done[state] = done.get(state, 0) | origins
                continue
            for piece in pieces.steps(text, at, state[0]):
                following = (piece, at + len(piece))
                open_[following] = open_.get(following, 0) | origins
    return done


def transfer(pieces: Pieces, text: str, left: int, right: int) -> tuple[list[State], list[State], np.ndarray]:
    """States at both borders of a chunk and the max-plus matrix between them; ``left`` 0 is the start of the text."""
    entries = pieces.crossing(text, left) if left else [("", 0)]
    exits = pieces.crossing(text, right)
    start = {(piece, left + over): 1 << k for k, (piece, over) in enumerate(entries)}
    certain = _borders(text, left + pieces.longest, right)
    if certain:  # whatever comes in by a valid way passes the certain borders alike
        through = 0
        for (_, end), origins in _reach(pieces, text, start, certain[0]).items():
            through |= origins if end == certain[0] else 0
        start = {("", certain[1]): through}
    reached = _reach(pieces, text, start, right)
    matrix = np.full((len(entries), len(exits)), -np.inf, np.float32)
    for column, (piece, over) in enumerate(exits):
        origins = reached.get((piece, right + over), 0)
        matrix[[k for k in range(len(entries)) if origins >> k & 1], column] = 0
    return entries, exits, matrix


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The state at the right border of each chunk on the best path that ends with the text.

    The exits of one matrix are the entries of the next; the last exit state is the end of the text.
    """
    product = lambda a, b: (a[:, :, None] + b[None]).max(1)
    heads = list(accumulate(matrices, product))
    chosen = [int(heads[-1][0].argmax())]
    for head, matrix in zip(heads[-2::-1], matrices[:0:-1]):
        chosen.append(int((head[0] + matrix[:, chosen[-1]]).argmax()))
    return chosen[::-1]


def encode_between(pieces: Pieces, text: str, entry: State, left: int, exit_: State, right: int) -> list[int]:
    """Ids of the pieces that follow ``entry`` up to and including ``exit_``."""

    def walk(last: str, at: int, end: int, final: str | None) -> list[str]:
        """The one valid way from ``at`` to ``end``."""
        ways: dict[State, tuple] = {(last, at): ()}
        while ways:
            here = min(e for _, e in ways)
            if here >= end:
                return next(_unroll(way) for (piece, e), way in ways.items() if e == end and final in (None, piece))
            for state in [s for s in ways if s[1] == here]:
                way = ways.pop(state)
                for piece in pieces.steps(text, here, state[0]):
                    if here + len(piece) <= end:
                        ways[piece, here + len(piece)] = (way, piece)
        raise ValueError("the chunk has no valid encoding between its borders")

    at, end = left + entry[1], right + exit_[1]
    if end == at:
        return []
    certain = _borders(text, at, end - len(exit_[0]) + 1)
    if not certain:
        return [k for piece in walk(entry[0], at, end, exit_[0]) for k in pieces.piece_ids(piece)]
    first, last = certain
    head = walk(entry[0], at, first, None) if first > at else []
    middle = pieces.library.encode(text[first + 1:last].replace(MARK, " ")) if last > first else []
    tail = walk("", last, end, exit_[0])
    return [*(k for p in head for k in pieces.piece_ids(p)), *middle, *(k for p in tail for k in pieces.piece_ids(p))]


def _unroll(way: tuple) -> list[str]:
    found = []
    while way:
        way, piece = way
        found.append(piece)
    return found[::-1]


@cache
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


_CHUNK = "key string, chunk int, left int, right int, text string"


def _long_texts(texts: DataFrame, model, chunk: int) -> DataFrame:
    """``key`` and ``ids`` of texts longer than ``chunk``, given as ``key`` and ``text`` once each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _pieces(model.value).longest
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                text = MARK + text.replace(" ", MARK)
                for number, begin in enumerate(range(0, len(text), chunk)):
                    first, end = max(0, begin - reach), min(len(text), begin + chunk)
                    yield pa.RecordBatch.from_pylist([{"key": key, "chunk": number, "left": begin - first, "right": end - first,
                                                       "text": text[first:end + reach]}], _arrow(_CHUNK))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                entries, exits, matrix = transfer(_pieces(model.value), row["text"], row["left"], row["right"])
                yield pa.RecordBatch.from_pylist([{"key": row["key"], "chunk": row["chunk"], "pieces": [p for p, _ in exits],
                                                   "over": [o for _, o in exits], "scores": matrix.ravel().tolist()}], _arrow(_MATRIX))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        width = [1, *map(len, rows["over"])]
        path = settle([np.array(s, np.float32).reshape(n, -1) for s, n in zip(rows["scores"], width)])
        exits = [(p[k], int(o[k])) for p, o, k in zip(rows["pieces"], rows["over"], path)]
        entries = [("", 0), *exits[:-1]]
        return pd.DataFrame({"key": rows["key"], "chunk": rows["chunk"], "entry": [p for p, _ in entries], "entry_over": [o for _, o in entries],
                             "exit": [p for p, _ in exits], "exit_over": [o for _, o in exits]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = encode_between(_pieces(model.value), r["text"], (r["entry"], r["entry_over"]), r["left"], (r["exit"], r["exit_over"]), r["right"])
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "chunk": r["chunk"], "ids": ids}], _arrow("key string, chunk int, ids array<int>"))

    chunks = texts.mapInArrow(cut, _CHUNK).repartition("key", "chunk")
    borders = chunks.mapInArrow(matrices, _MATRIX).groupBy("key").applyInPandas(
        choose, "key string, chunk int, entry string, entry_over int, exit string, exit_over int")
    parts = chunks.join(borders, ["key", "chunk"]).mapInArrow(encode, "key string, chunk int, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return parts.groupBy("key").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))


_MATRIX = "key string, chunk int, pieces array<string>, over array<int>, scores array<float>"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32()),
             "array<float>": pa.list_(pa.float32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])


def encode_texts(docs: DataFrame, model_file: str, chunk: int = 65_536) -> DataFrame:
    """``doc_id`` and ``ids`` (the SentencePiece ids) of every row's whole text.

    Null and empty texts have no ids.  Repeated rows are kept; a long text that occurs in several rows is encoded once.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs["doc_id"], F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model.value).library
        for batch in slices(batches):
            ids = library.encode(batch.column("text").to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    brief = rows.where(F.length("text") <= chunk).mapInArrow(encode, f"doc_id {kind}, ids array<int>")
    long = rows.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    found = _long_texts(long.select("key", "text").dropDuplicates(["key"]), model, chunk)
    return brief.unionByName(long.select("doc_id", "key").join(found, "key").select("doc_id", "ids"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` with ``decoded``: the text behind ``ids``; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept, F.lit("").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model.value).library
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [library.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(decode, schema)


def encode_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_pieces, ids and decoded (the text that the ids give back) with ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The ids are written once before they are decoded: a task that did both would keep two Python workers, each with the model.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = stage(docs.sparkSession, encode_texts(docs, model), "piece-ids")
    return decode_texts(encoded, model).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "decoded")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded."""
    return encode_documents(documents(spark, folder))
