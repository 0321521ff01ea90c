"""Tokenizer alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from landfall.llm.alignment import align_tokens, common_cuts

PARTS = ["a", "the", " ", "  ", "\n", "'s", "12", "é", "日本", "🎈", "<|endoftext|>", "</s>", "ing", "-----", "▁", "\x00", "xyzzy"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(files, texts: list[str | None]) -> list[tuple]:
    with open(files[0], encoding="utf-8") as file:
        entries = {k: t for t, k in json.load(file)["model"]["vocab"].items()}
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    piece = lambda k: bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = [(k, bytes(byte[c] for c in entries[k])) for k in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, piece(k)) for k in pieces.encode(text or "")]
        if not text or any(b"".join(t for _, t in own) != (" " + text).encode() for own in (a, b)):
            found.append(None)
            continue
        groups, own, at = [], ([], []), [0, 0]
        lists = [list(a), list(b)]
        while lists[0] or lists[1]:
            side = 0 if at[0] <= at[1] and lists[0] else 1
            token, raw = lists[side].pop(0)
            own[side].append(token)
            at[side] += len(raw)
            if at[0] == at[1]:
                groups.append(own)
                own = ([], [])
        found.append((len(a), len(b), groups))
    count = Counter((g[0][-1], g[1][-1]) for f in found if f for g in f[2])
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    result = []
    for f in found:
        if not f:
            result.append((0, 0, 0, 0, 0, 0, ""))
            continue
        links = [(g[0][-1], g[1][-1]) for g in f[2]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in f[2])
        result.append((f[0], f[1], len(f[2]), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                       hashlib.sha256(written.encode()).hexdigest()))
    return result


def test_cuts_are_all_common_ends():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 3_000):
        for dense in (0.01, 0.5, 1.0):
            a = np.unique(rng.integers(0, size * 4, size))
            b = np.unique(np.append(a[rng.random(len(a)) < dense] if dense else a[:0], rng.integers(0, size * 4, size)))
            b = np.unique(np.append(b, a[-1]))
            assert (common_cuts(a, b, np.array([len(a) - 1])) == np.flatnonzero(np.isin(a, b))).all()


def test_alignment_equals_a_plain_walk(spark, odd_docs, files):
    rng = random.Random(8)
    made = [(1_000 + k, "".join(rng.choices(PARTS, k=rng.randint(0, 40)))) for k in range(400)]
    docs = odd_docs.unionByName(spark.createDataFrame(made, "doc_id long, text string"), allowMissingColumns=True).repartition(4)
    rows = docs.select("doc_id", "text").collect()
    found = align_tokens(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    wanted = [(r.doc_id, *figures) for r, figures in zip(rows, expected(files, [r.text for r in rows]))]
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert sum(w[1] > 0 for w in wanted) > 100 and sum(w[1] == 0 for w in wanted) > 20


def test_no_documents(no_docs, files):
    assert align_tokens(no_docs, *files).count() == 0
