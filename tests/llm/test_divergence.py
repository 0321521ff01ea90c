"""The comparison of sources against plain counting, also with digests so short that terms collide."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from landfall.llm import divergence


def expected(rows: list[tuple], least_docs: int, most_terms: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = [t.translate(lower) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        used[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = []
    for lang in docs:
        common = [t for t, n in docs[lang].items() if n >= least_docs]
        total = sum((used[g] for g in used if g[0] == lang), Counter())

        def share(counts: Counter) -> dict[str, int]:
            below = sum(counts[t] for t in common) + 5 * len(common)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // below for t in common}

        shares, usual = {g[1]: share(c) for g, c in used.items() if g[0] == lang}, share(total)
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in common), other.encode()) for other, q in shares.items() if other != source]
            above = [(usual[t] - p[t], t.encode()) for t in common if used[lang, source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:most_terms])):
                result += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(result)


@pytest.mark.parametrize("bits,cells", [(64, 1 << 22), (4, 1 << 22), (64, 20)])
def test_sources_equal_plain_counts(spark, odd_docs, bits, cells, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS", cells)
    rng = random.Random(5)
    words = ["Éa", "the", "The", "of", "日本", "a1b", "x-y", "\x00z", "[q]", *(f"{a}{b}" for a in "abcd" for b in "efghi")]
    made = [(rng.choice(["xx", "yy", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 12)))) for _ in range(300)]
    made.append(("zz", "alone", "rare"))
    docs = odd_docs.unionByName(spark.createDataFrame(made, "lang string, source string, text string"), allowMissingColumns=True)
    found = divergence.compare_sources(docs.repartition(4), least_docs=6, most_terms=4, digest_bits=bits).collect()
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert sorted(map(tuple, found)) == expected(rows, 6, 4)


def test_no_documents(no_docs):
    assert divergence.compare_sources(no_docs).count() == 0
