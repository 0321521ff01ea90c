"""SimHash, MinHash and repeat removal against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from landfall.llm.arrays import Texts
from landfall.llm import fingerprints
from landfall.llm.fingerprints import fingerprint_texts, likeness, signatures
from landfall.llm.repeats import remove_repeats
from landfall.llm.simhash import block_masks, close_pairs, drop_near_duplicates, near_duplicates, xxh64

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().translate(LOWER).split()
    parts = [b" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_xxh64_equals_the_library():
    data = np.frombuffer(bytes(range(256)) * 2 + bytes(8), np.uint8)
    start = np.arange(200)
    size = np.arange(200) % 131
    expected = [xxhash.xxh64_intdigest(data[a:a + n].tobytes(), 42) for a, n in zip(start, size)]
    assert xxh64(data, start, size).tolist() == expected


def test_near_duplicates_equal_brute_force(odd_docs, texts):
    found = near_duplicates(odd_docs).collect()
    assert Counter(r.doc_id for r in found) == Counter([*texts, 1, 1, None])
    prints = {k: plain_simhash(t) for k, t in texts.items()} | {None: plain_simhash("no id here")}
    assert all(r.fingerprint % 2 ** 64 == prints[r.doc_id] for r in found)
    group = {k: k for k in texts}
    for _ in texts:  # spread the least id over links
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == group
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({*group.values(), None})


def test_one_row_of_each_component_stays(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")  # made-up texts
    rows = [(1, one), (1, two), (2, two), (None, one), (None, three), (None, three), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter([(1, one), (1, two), (None, three), (5, None)])


def test_close_pairs_connect_what_is_close():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 2, False)) for _ in range(400)], np.uint64)
    prints = np.unique(np.repeat(seeds, 10) ^ flips)
    a, b = close_pairs(np.zeros(len(prints), np.int64), prints, 4)
    group = np.arange(len(prints))
    group[a] = b
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert (group[:, None] == group)[near].all() and len(a) < len(prints)


def test_block_masks_leave_no_close_pair_out():
    rng = np.random.default_rng(2)
    for count in (10, 10 ** 8, 10 ** 12):
        masks = block_masks(4, count)
        for _ in range(300):
            flip = sum(1 << int(b) for b in rng.choice(64, 4, False))
            assert any(not flip & mask for mask in masks)


def test_signatures_estimate_jaccard():
    words = [f"w{k}" for k in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    found = signatures(pa.array([a, b, a, None, "", "short text"]))
    assert abs(likeness(found[:1], found[1:2])[0] - 996 / 2996) < 0.12
    assert likeness(found[:1], found[2:3])[0] == 1 and likeness(found[3:4], found[4:5])[0] == 1
    assert likeness(found[5:], found[:1])[0] < 0.05


def test_fingerprints_keep_rows_and_columns(odd_docs, no_docs):
    rows = fingerprint_texts(odd_docs.select("doc_id", "part", "text"), {"print": "text"}, {"self": ("text", "text")})
    assert rows.columns == ["doc_id", "part", "print", "self"] and rows.count() == odd_docs.count()
    assert {r.self for r in rows.collect()} == {1.0}
    assert fingerprint_texts(no_docs.select("text"), {"print": "text"}, {}).count() == 0


def test_similar_texts_equal_brute_force(spark, odd_docs, texts, no_docs):
    body = [f"word{k}" for k in range(300)]  # made-up texts, each with a few more words replaced
    made = {100 + k: " ".join([f"new{k}-{j}" for j in range(9 * k)] + body[9 * k:]) for k in range(12)}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    every = texts | made

    def sets(text):
        words = (text or "").encode().split()
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))}

    own = {k: sets(t) for k, t in every.items()}
    group = {k: k for k in every}
    for _ in every:  # spread the least id over links
        for a in every:
            for b in every:
                if len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = fingerprints.near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter([*every, 1, 1, None])
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == group
    assert fingerprints.near_duplicates(no_docs).count() == 0


def test_large_files_are_compared_in_tiles(spark):
    body = [f"word{k}" for k in range(200)]
    made = [(k, " ".join([*body, f"end{k}"])) for k in range(40)]
    sets = (fingerprints.shingle_sets(spark.createDataFrame(made, "doc_id long, text string"))
            .selectExpr("cast(doc_id as string) node", "bands", "shingles"))
    links = fingerprints.link_sets(sets, 0.8, tile=1_000).collect()
    joined = {"0"}
    for _ in made:
        joined |= {x for r in links if {r.a, r.b} & joined for x in (r.a, r.b)}
    assert len(joined) == 40


def test_repeats_equal_brute_force(odd_docs, texts, no_docs):
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][at:at + 13]), k)
    expected = {None: (3, 0, "no id here")}
    for k, own in words.items():
        gone = {at + j for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < k for j in range(13)}
        expected[k] = (len(own), len(gone), b" ".join(w for at, w in enumerate(own) if at not in gone).decode())
    found = remove_repeats(odd_docs, words_per_part=500).collect()
    assert len(found) == odd_docs.count()
    assert all((r.n_words, r.n_removed, r.kept) == expected[r.doc_id] for r in found)
    assert remove_repeats(no_docs).count() == 0


def test_words_are_split_at_six_characters_only():
    texts = Texts(pa.array(["a\xa0b c\x0bd\x85e", None, "\x1cf"]))
    assert texts.words.tolist() == [3, 0, 1]
