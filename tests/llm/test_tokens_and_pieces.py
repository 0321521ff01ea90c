"""Token counts and SentencePiece chunks against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from landfall.llm.pieces import MARK, Pieces, decode_texts, encode_between, encode_documents, encode_texts, settle, transfer
from landfall.llm.token_counts import PrefixTable, TokenCounter, Vocabulary, count_tokens

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'re", "'r", "'", "!", "12", "é", "日", "🎈", "<|endoftext|>", "<|end", "ing", "-----", "'ll", "e", MARK, "xx"]


def made_up(rng: random.Random, most: int) -> str:
    return "".join(rng.choices(PARTS, k=rng.randint(0, most)))


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_prefix_counts_equal_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    with open(path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    counter, rng = TokenCounter(vocabulary), random.Random(1)
    for _ in range(300):
        text, limit = made_up(rng, 12), rng.randint(0, 8)
        counts = [count(text[:k]) for k in range(len(text) + 1)]
        table = PrefixTable(vocabulary, text)
        assert [table[k] for k in range(len(text) + 1)] == counts
        tokens, fits = counter.count([text], limit)
        assert (tokens[0], fits[0]) == (counts[-1], max(k for k, n in enumerate(counts) if n <= limit))


def test_token_counts_of_odd_rows(odd_docs, texts, no_docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = count_tokens(odd_docs, path).where("doc_id is not null").collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert count_tokens(no_docs, path).count() == 0


def test_chunks_give_the_encoding_of_the_whole(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = Pieces(file.read())
    rng = random.Random(2)
    for _ in range(300):
        text, size = made_up(rng, 25) or "a", rng.choice([1, 2, 7, 20, 50])
        marked = MARK + text.replace(" ", MARK)
        borders = [(a, min(len(marked), a + size)) for a in range(0, len(marked), size)]
        _, exits, matrices = zip(*(transfer(pieces, marked, a, b) for a, b in borders))
        states = [e[k] for e, k in zip(exits, settle(list(matrices)))]
        ids = [k for (a, b), entry, end in zip(borders, [("", 0), *states], states) for k in encode_between(pieces, marked, entry, a, end, b)]
        assert ids == pieces.library.encode(text)


def test_round_trip_of_odd_rows(odd_docs, texts, no_docs, folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    with open(model, "rb") as file:
        library = Pieces(file.read()).library
    found = decode_texts(encode_texts(odd_docs, model, chunk=1_000), model).where("doc_id is not null").collect()
    assert len(found) == len(texts) + 2
    for row in found:
        assert row.decoded == (texts[row.doc_id] or "") and row.ids == library.encode(texts[row.doc_id] or "")
    assert encode_texts(no_docs, model).count() == 0


def test_no_task_encodes_and_decodes(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    found = encode_documents(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.decoded for r in found.collect()} == {1: "one text", 2: ""}
