"""Quality classifier: a factorisation machine over whole texts.

A text's features are its distinct words, hashed to a fixed number of buckets, structure
statistics of the text and numeric metadata columns.  Every pair of features has an
interaction weight, the dot product of two short vectors; the sum over all pairs is scored
in linear time as half the difference between the square of the sum and the sum of squares.

The model is fitted on a bounded sample of labelled texts and is a few hundred kilobytes at
any corpus size, so tasks can carry it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import Texts, mix, slices
from landfall.llm.documents import bounded_sample, documents, fold
from landfall.llm.statistics import text_counts
from landfall.tables import read_table

BUCKETS = 1 << 13
STRUCTURE = 9


@dataclass
class Features:
    """``owner``, ``bucket``, ``value``: the hashed words of each text; ``dense``: one row per text."""

    owner: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def _word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's words: owner and bucket, sorted."""
    keys = np.unique(texts.owner() * BUCKETS + (mix(texts.hashes()) % np.uint64(BUCKETS)).astype(np.int64))
    return keys // BUCKETS, keys % BUCKETS


def _structure(texts: Texts) -> np.ndarray:
    c = text_counts(texts)
    share = lambda a, b: c[a] / np.maximum(c[b], 1)
    return np.column_stack([
        share("word_chars", "n_words") / 10, share("n_symbols", "word_chars"), share("n_upper", "word_chars"),
        share("n_digits", "word_chars"), share("n_punctuation", "n_words"), share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"), share("n_stutters", "n_words"), np.log1p(c["n_words"]) / 10])


def _metadata(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Logarithms of the metadata columns, each followed by a mark for null."""
    columns = []
    for name in names:
        value = pc.cast(batch.column(name), pa.float64())
        known = pc.fill_null(pc.and_(pc.is_valid(value), pc.is_finite(value)), False).to_numpy(zero_copy_only=False)
        plain = np.where(known, np.nan_to_num(pc.fill_null(value, 0.0).to_numpy(zero_copy_only=False)), 0)
        columns += [np.sign(plain) * np.log1p(np.abs(plain)) / 10, ~known]
    return np.column_stack(columns).astype(float) if columns else np.zeros((batch.num_rows, 0))


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> Features:
    texts = Texts(batch.column("text"))
    owner, bucket = _word_buckets(texts)
    size = np.bincount(owner, minlength=len(texts))
    return Features(owner, bucket, 1 / np.sqrt(size[owner]), np.hstack([_structure(texts), _metadata(batch, metadata)]))


@dataclass
class FactorisationMachine:
    """``bias``, ``weight`` per feature and ``factor`` (features x rank); dense features come last."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def margin(self, x: Features) -> np.ndarray:
        n = len(x.dense)
        dense = np.clip((x.dense - self.centre) / self.scale, -5, 5)
        linear = np.bincount(x.owner, self.weight[x.bucket] * x.value, n) + dense @ self.weight[BUCKETS:]
        pairs = np.zeros(n)
        for factor in self.factor.T:
            terms = factor[x.bucket] * x.value
            total = np.bincount(x.owner, terms, n) + dense @ factor[BUCKETS:]
            squares = np.bincount(x.owner, terms * terms, n) + (dense ** 2) @ (factor[BUCKETS:] ** 2)
            pairs += total * total - squares
        return self.bias + linear + pairs / 2

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_machine(rows: Features, label: np.ndarray, rank: int = 4, epochs: int = 40, batch: int = 256,
                rate: float = 0.01, decay: float = 1e-3, seed: int = 11) -> FactorisationMachine:
    """Fit by Adam on the logistic loss.  Without rows, every text scores one half."""
    rng = np.random.default_rng(seed)
    width = rows.dense.shape[1]
    centre = rows.dense.mean(0) if len(label) else np.zeros(width)
    scale = np.maximum(rows.dense.std(0), 1e-3) if len(label) else np.ones(width)
    dense = np.clip((rows.dense - centre) / scale, -5, 5)
    # One parameter row per feature: its weight, then its vector.
    theta = np.hstack([np.zeros((BUCKETS + width, 1)), rng.normal(0, 0.01 if len(label) else 0, (BUCKETS + width, rank))])
    share = (label.sum() + 1) / (len(label) + 2)
    bias, first, second, step = float(np.log(share / (1 - share))), np.zeros_like(theta), np.zeros_like(theta), 0
    bound = np.append(np.searchsorted(rows.owner, np.arange(len(label))), len(rows.owner))
    for _ in range(epochs if len(label) else 0):
        for part in np.array_split(rng.permutation(len(label)), max(1, len(label) // batch)):
            size = bound[part + 1] - bound[part]
            at = np.repeat(bound[part] - np.append(0, np.cumsum(size[:-1])), size) + np.arange(size.sum())
            owner = np.repeat(np.arange(len(part)), size)
            bucket, value, d = rows.bucket[at], rows.value[at], dense[part]
            terms = theta[bucket] * value[:, None]
            total = np.column_stack([np.bincount(owner, column, len(part)) for column in terms.T]) + d @ theta[BUCKETS:]
            squares = (np.bincount(owner, (terms[:, 1:] ** 2).sum(1), len(part))
                       + ((d ** 2) @ (theta[BUCKETS:, 1:] ** 2)).sum(1))
            margin = bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[part]) / len(part)
            pull = total.copy()
            pull[:, 0] = 1
            words = pull[owner]
            words[:, 1:] -= terms[:, 1:]
            gradient = decay * theta / len(theta) ** 0.5
            words *= (error[owner] * value)[:, None]
            for k in range(rank + 1):
                gradient[:BUCKETS, k] += np.bincount(bucket, words[:, k], BUCKETS)
            gradient[BUCKETS:] += d.T @ (pull * error[:, None])
            gradient[BUCKETS:, 1:] -= theta[BUCKETS:, 1:] * ((d ** 2).T @ error)[:, None]
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, theta[:, 0].copy(), theta[:, 1:].copy(), centre, scale)


def _texts(docs: DataFrame, metadata: Sequence[str], *more: Column) -> DataFrame:
    return docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"),
                       *(docs[name].cast("double").alias(f"m{k}") for k, name in enumerate(metadata)), *more)


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",),
                  most_rows: int = 6_000) -> FactorisationMachine:
    """Fit the machine on ``labels`` (doc_id, quality 0 or 1); rows with a null are skipped.

    About ``most_rows`` labelled texts are used at the most.  Each reaches the Spark driver as
    at most ``BUCKETS`` numbers, whatever its length.
    """
    known = bounded_sample(labels.where("quality is not null and doc_id is not null").select("doc_id", "quality"),
                           "doc_id", most_rows).withColumnRenamed("quality", "label")
    rows = _texts(docs, metadata).join(F.broadcast(known), "doc_id")
    names = [f"m{k}" for k in range(len(metadata))]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = features(batch, names)
            bounds = np.append(np.searchsorted(x.owner, np.arange(batch.num_rows)), len(x.owner)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(batch.column("label"), pa.float64()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.bucket.astype(np.int16))),
                 pa.array(list(x.dense), pa.list_(pa.float64()))], ["doc_id", "label", "buckets", "dense"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(extract, f"doc_id {kind}, label double, buckets array<smallint>, dense array<double>").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    sizes = pc.list_value_length(found["buckets"]).to_numpy()
    owner = np.repeat(np.arange(len(found)), sizes)
    bucket = pc.list_flatten(found["buckets"]).to_numpy().astype(np.int64)
    dense = pc.list_flatten(found["dense"]).to_numpy().reshape(-1, STRUCTURE + 2 * len(metadata))
    return fit_machine(Features(owner, bucket, 1 / np.sqrt(sizes[owner]), dense), found["label"].to_numpy())


def score_quality(docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row's whole text.

    Null texts count as empty and null metadata as unknown; repeated rows each get their score.
    """
    rows = _texts(docs, metadata)
    names = [f"m{k}" for k in range(len(metadata))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(machine.score(features(batch, names)))], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Labels of the held-out quarter (CRC-32 of doc_id modulo 4 is 2) take no part in the fitting.
    """
    docs = documents(spark, folder)
    machine = learn_quality(docs, read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2))
    return (score_quality(docs, machine)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
