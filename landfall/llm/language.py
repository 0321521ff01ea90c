"""Language identification by known words, with character n-grams behind them.

A word that the model knows adds its log frequency in each language.  An unknown word falls
back to character n-grams: each of its letters takes the longest known n-gram that begins
there, from ``LONGEST`` letters down to one, and the word adds the mean over its letters.
Words are runs of Unicode letters in lower case.

The model knows every language, word and n-gram of a bounded sample of texts, so tasks can carry
it however large the corpus is.  Most words belong to few languages; only those are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import hash_spans, mix, slices
from landfall.llm.documents import documents, fold, spare_name
from landfall.session import stage

LONGEST = 4
STEP = 1 << 21
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Letters:
    """The letters of a batch: ``code`` points with 0 between words, and the word spans."""

    def __init__(self, column: pa.Array):
        texts = [(t or "").lower() for t in column.to_pylist()]
        code = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4")
        letter = _letters()[code]
        self.code = np.where(letter, code, 0).astype("<u4")
        edges = np.flatnonzero(np.diff(letter, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.words = np.diff(np.searchsorted(self.start, ends), prepend=0)

    def word_hashes(self) -> np.ndarray:
        padded = np.append(self.code, np.zeros(2, "<u4")).view(np.uint8)
        return hash_spans(padded, self.start * 4, (self.end - self.start) * 4)

    def positions(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter of the given words, and the index into ``words`` it belongs to."""
        size = self.end[words] - self.start[words]
        owner = np.repeat(np.arange(len(words)), size)
        before = np.append(0, np.cumsum(size))[:-1]
        return (self.start[words] - before)[owner] + np.arange(size.sum()), owner

    def grams(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the n-grams that begin at ``at``; one that leaves its word ends in marks for that."""
        total = np.full(len(at), n, np.uint64)
        inside = np.ones(len(at), bool)
        for k in range(n):
            code = self.code[np.minimum(at + k, len(self.code) - 1)] * inside
            inside &= code > 0
            total = total * np.uint64(0x100000001B3) + code.astype(np.uint64)
        return mix(total)


@dataclass
class Frequencies:
    """Log frequencies of hashed words, or of n-grams of one length, in each language.

    ``keys`` are sorted.  Those of ``keys[i]`` are ``rest`` for all languages, and ``more`` on top for the
    languages in which it occurs: the entries ``first[i]`` to ``first[i + 1]`` of ``lang`` and ``more``.
    """

    keys: np.ndarray
    first: np.ndarray
    lang: np.ndarray
    more: np.ndarray
    rest: np.ndarray

    @classmethod
    def of_counts(cls, hashes: np.ndarray, lang: np.ndarray, count: np.ndarray, languages: int) -> Frequencies:
        """From one row per hash and language; half an occurrence is added to each."""
        order = np.lexsort((lang, hashes))
        keys, first = np.unique(hashes[order], return_index=True)
        total = np.bincount(lang, count, languages)
        return cls(keys, np.append(first, len(hashes)), lang[order], np.log(2.0 * count[order] + 1),
                   np.log(0.5 / (total + 0.5 * len(keys) + 1)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each hash among the keys, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def add_to(self, scores: np.ndarray, owner: np.ndarray, at: np.ndarray, weight: np.ndarray) -> None:
        """Add the log frequencies of the keys ``at``, times ``weight``, to the rows ``owner`` of ``scores``."""
        scores += np.outer(np.bincount(owner, weight, len(scores)), self.rest)
        size = self.first[at + 1] - self.first[at]
        ends = np.cumsum(size)
        begin = 0
        while begin < len(at):  # so many entries at a time that memory stays bounded
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + STEP, "right")))
            part, spread = at[begin:end], size[begin:end]
            entry = np.repeat(self.first[part] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
            cell = np.repeat(owner[begin:end], spread) * scores.shape[1] + self.lang[entry]
            scores += np.bincount(cell, self.more[entry] * np.repeat(weight[begin:end], spread), scores.size).reshape(scores.shape)
            begin = end


@dataclass
class LanguageModel:
    """``tables[n]``: frequencies of the n-grams, or of whole words for 0, in ``languages``."""

    languages: list[str]
    tables: list[Frequencies]

    def scores(self, letters: Letters) -> np.ndarray:
        """The log likelihood of each text of a batch in each language."""
        scores = np.zeros((len(letters.words), len(self.languages)))
        text = np.repeat(np.arange(len(letters.words)), letters.words)
        at, known = self.tables[0].find(letters.word_hashes())
        self.tables[0].add_to(scores, text[known], at[known], np.ones(known.sum()))
        unknown = np.flatnonzero(~known)
        position, owner = letters.positions(unknown)
        weight = 1 / np.maximum(letters.end[unknown] - letters.start[unknown], 1)
        for n in range(LONGEST, 0, -1):
            at, found = self.tables[n].find(letters.grams(position, n))
            self.tables[n].add_to(scores, text[unknown][owner[found]], at[found], weight[owner[found]])
            position, owner = position[~found], owner[~found]
        return scores

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its probability; ties go to the first by name."""
        letters = Letters(column)
        if not self.languages:
            return np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        total = self.scores(letters)
        chance = np.exp(total - total.max(1, keepdims=True))
        best = chance.argmax(1)
        blank = letters.words == 0
        name = np.where(blank, UNDETERMINED, np.array(self.languages, object)[best])
        return name, np.where(blank, 0.0, 1 / chance.sum(1))


def _count(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Occurrences of each word (n = 0) and n-gram per language number: n, hash, lang, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: k for k, name in enumerate(languages)}
        for batch in slices(batches):
            letters = Letters(batch.column("text"))
            spoken = np.repeat(np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64), letters.words)
            position, owner = letters.positions(np.arange(len(letters.start)))
            for n in range(LONGEST + 1):
                hashes, lang = ((letters.grams(position, n), spoken[owner]) if n else (letters.word_hashes(), spoken))
                order = np.lexsort((hashes, lang))
                hashes, lang = hashes[order], lang[order].astype(np.int32)
                fresh = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (lang[1:] != lang[:-1]))[:len(hashes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(fresh), n, np.int32)), pa.array(hashes[fresh].view(np.int64)),
                     pa.array(lang[fresh]), pa.array(np.diff(fresh, append=len(hashes)))], ["n", "hash", "lang", "count"])

    return (docs.mapInArrow(count, "n int, hash long, lang int, count long")
            .groupBy("n", "hash", "lang").agg(F.sum("count").alias("count")))


def even_share(counts: list[int], most: int) -> float:
    """How many texts each language may give so that all together give ``most``; small ones give all they have."""
    for k, count in enumerate(sorted(counts)):
        share = most / (len(counts) - k)
        if count > share:
            return share
        most -= count
    return max(counts, default=0)


def learn_languages(docs: DataFrame, most_texts: int = 4_000, least_texts: int = 20) -> LanguageModel:
    """Fit the model on ``docs`` (doc_id, text, lang); rows with a null are skipped.

    About ``most_texts`` texts are used, chosen by a hash of their id and shared evenly among the
    languages, so that rare ones keep theirs in a corpus of any size.  Each language gives about
    ``least_texts`` or all it has, also where many languages exceed ``most_texts`` by that.
    """
    labelled = docs.where("doc_id is not null and text is not null and lang is not null").select(
        "doc_id", docs["text"].cast("string").alias("text"), docs["lang"].cast("string").alias("lang"))
    spoken = labelled.groupBy("lang").count().orderBy("lang").collect()
    languages = [row["lang"] for row in spoken]
    share, spread = max(least_texts, even_share([row["count"] for row in spoken], most_texts)), 1 << 30
    limits = docs.sparkSession.createDataFrame([(row["lang"], int(spread * min(1, share / row["count"]))) for row in spoken],
                                               "lang string, limit long")
    sample = (labelled.join(F.broadcast(limits), "lang")
              .where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(spread)) < F.col("limit")).drop("limit"))
    counts = stage(docs.sparkSession, _count(sample, languages), "language-counts")
    tables = []
    for n in range(LONGEST + 1):
        rows = counts.where(F.col("n") == n).select("hash", "lang", "count").toArrow()
        tables.append(Frequencies.of_counts(rows["hash"].to_numpy().view(np.uint64), rows["lang"].to_numpy(),
                                            rows["count"].to_numpy(), len(languages)))
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score`` (replaced if present).

    A null text, or one without a letter, is ``und`` with score 0.  Repeated rows keep their own results.
    """
    kept = [name for name in docs.columns if name not in ("lang_pred", "lang_score")]
    text = spare_name(docs.columns, "_text")
    rows = docs.select(*(docs[name] for name in kept), docs["text"].cast("string").alias(text))
    schema = rows.drop(text).withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            name, score = model.predict(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(name, pa.string()), pa.array(score)],
                                             [*kept, "lang_pred", "lang_score"])

    return rows.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    The held-out fifth (CRC-32 of doc_id modulo 5 is 0) takes no part in the fitting.
    """
    docs = documents(spark, folder)
    model = learn_languages(docs.where(fold("doc_id", 5) != 0))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred",
                    F.col("lang_score").alias("score")))
