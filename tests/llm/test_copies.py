"""Exact copies against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import copies


@pytest.mark.parametrize("count,span", [(0, 10), (1, 1), (1, 1 << 50), (10, 10), (5_000, 1 << 40), (5_000, 6_000)])
def test_golomb_round_trip(count, span):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, span, count)) if count != span else np.arange(span)
    coded = copies.golomb_encode(values, span)
    assert (copies.golomb_decode(coded) == values).all()
    if count == 5_000:
        assert len(coded) * 8 < len(values) * (np.log2(span / len(values)) + 2.5) + 200


def expected(rows) -> list[tuple]:
    plain = lambda text: re.sub("[\x20\x09-\x0d]+", " ", text or "")
    size = Counter(plain(t) for _, t in rows)
    least = {}
    for k, t in rows:
        if k is not None:
            least[plain(t)] = min(k, least.get(plain(t), k))
    return sorted(((k, least.get(plain(t)), size[plain(t)], hashlib.sha256(plain(t).encode()).hexdigest()) for k, t in rows), key=repr)


@pytest.mark.parametrize("hot", [0, 3_000])
def test_copies_equal_a_plain_grouping(spark, odd_docs, hot, monkeypatch):
    monkeypatch.setattr(copies, "LIST", 500)
    many = spark.range(100, 100 + hot).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the  same").otherwise(F.concat(F.lit("no "), F.col("id") % 1_500)).alias("text"))
    docs = odd_docs.unionByName(many, allowMissingColumns=True).repartition(5)
    found = copies.mark_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])
    stays = Counter(r.text_sha256 for r in found if r.kept)
    assert stays == Counter({r.text_sha256: 1 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_no_documents(no_docs):
    assert copies.mark_copies(no_docs).count() == 0
