"""Apportionment against plain quotients, the mix against its targets, and the stages in a row."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.documents import documents
from landfall.llm.mixing import apportion, mix_documents, mix_sizes


def test_apportionment_equals_highest_quotients(spark):
    rng = random.Random(3)
    seats = {g: rng.choice([0, 1, 3, 10, 57, 1000]) for g in range(30)}
    votes = {(g, p): float(rng.choice([0, 1, 5, 7, 7, 100, 1000 * rng.random()])) for g in seats for p in range(rng.randint(1, 9))}
    rows = spark.createDataFrame([(g, p, v, seats[g]) for (g, p), v in votes.items()], "g int, p int, votes double, seats long")
    found = {(r.g, r.p): r.won for r in apportion(rows, ["g"], "p", "votes", "seats", "won").collect()}
    for g, count in seats.items():
        quotients = sorted((-v / (2 * k + 1), p) for (own, p), v in votes.items() if own == g and v for k in range(count))[:count]
        assert all(found[own, p] == sum(q == p for _, q in quotients) for own, p in votes if own == g)


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = mix_sizes(odd_docs).collect()
    assert len(rows) == odd_docs.count() and sorted(map(str, rows)) == sorted(map(str, mix_sizes(odd_docs).collect()))
    assert all(r.taken <= 3 * r.size for r in rows)
    for target, size in {(r.target, r.source_size) for r in rows}:
        own = [r for r in rows if (r.target, r.source_size) == (target, size)]
        assert abs(sum(r.taken for r in own) - target) <= 100 and target <= 3 * size
    mixed = mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_sizes(no_docs).count() == mix_documents(no_docs).count() == 0


def test_mixed_texts_stay_whole(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    mixed = corpus_pipeline.mix_sources(spark, odd_docs, "").collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    rows = [(k, f"s{k % 40}", " ".join(["word"] * (20 + k * 7 % 60))) for k in range(800)]  # made-up texts in 40 small sources
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = {f"s{r.doc_id % 40}": r.target for r in mix_sizes(docs).collect()}
    taken = Counter()
    for r in mix_documents(docs, whole_texts=True).collect():
        assert r.text == rows[r.doc_id][2]
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[source] - target) <= 80 / 2 + 10 for source, target in targets.items())


def test_small_sources_in_a_large_corpus_meet_their_targets(spark):
    docs = spark.range(200_000).selectExpr("id AS doc_id", "if(id < 20, 'small', 'large') AS source",
                                           "if(id < 20, 'a text of five words', 'one') AS text")
    small = mix_sizes(docs).where("doc_id < 20").collect()
    assert small[0].target == 300 and sum(r.taken for r in small) == 300


def test_texts_without_any_language_label_stay(spark, odd_docs, texts):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    lettered = [k for k, t in texts.items() if any(c.isalpha() for c in t or "")]
    assert Counter(r.doc_id for r in rows) == Counter([*lettered, 1, 1, None]) and {r.lang for r in rows} == {None}


def test_stages_in_a_row(spark, sf_tiny, odd_docs):
    docs = documents(spark, sf_tiny)
    for _, function in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stage(spark, function(spark, docs, sf_tiny), "test-stage")
        assert docs.columns == columns and docs.count() > 150
    final = corpus_pipeline.run(spark, sf_tiny)
    assert final.count() == docs.count() and final.where("n_pieces = 0").count() == 0
    assert corpus_pipeline.keep_languages(spark, odd_docs, sf_tiny).columns == odd_docs.columns
