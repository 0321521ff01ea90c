"""Exact token counts of texts and of all their prefixes for byte-level BPE vocabularies.

In byte-level BPE, the tokens of a prefix follow from shorter prefixes: the last token of the
first i bytes is the one token ``t`` ending there that stays apart from the last token of the
first ``i - len(t)`` bytes.  Dynamic programming over prefixes therefore stores the exact
count at every prefix of a word, and running totals over words extend it to the whole text.
How far a text fits a token budget is then read off the table; nothing is encoded again.

Words are what the vocabulary's split pattern yields, found here for a whole batch at once.
Each task counts every distinct word once and keeps a bounded number of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import hash_spans, slices
from landfall.llm.documents import documents

BLANK, SPACE, LETTER, NUMBER, OTHER, END = range(6)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@cache
def _classes() -> np.ndarray:
    """The class of every code point in the split pattern."""
    found = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for match in regex.finditer(pattern, every):
            shift = lambda at: at + 0x800 * (at >= 0xD800)
            found[shift(match.start()):shift(match.end() - 1) + 1] = kind
    found[32] = BLANK
    return found


class Vocabulary:
    """A byte-level BPE vocabulary read from the JSON text of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}
        raw = lambda token: bytes(byte[c] for c in token)
        self.special = [t["content"] for t in read["added_tokens"]]
        merges = (m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {raw(t) for t in read["model"]["vocab"] if t not in self.special}
        self.longest = max(map(len, self.tokens))
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def encode(self, word: bytes) -> list[bytes]:
        """The tokens of a short word, by merging the pair of lowest rank until none is left."""
        parts = [word[k:k + 1] for k in range(len(word))]
        while len(parts) > 1:
            rank, pair = min((self.ranks.get(p, len(self.ranks)), p) for p in zip(parts, parts[1:]))
            if rank == len(self.ranks):
                break
            joined, k = [], 0
            while k < len(parts):
                hit = tuple(parts[k:k + 2]) == pair
                joined.append(pair[0] + pair[1] if hit else parts[k])
                k += 1 + hit
            parts = joined
        return parts

    def stays_apart(self, left: bytes, right: bytes) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 2_000_000:
                self.apart.clear()
            known = self.apart[left, right] = self.encode(left + right) == ([left, right] if left else [right])
        return known

    def prefix_counts(self, word: bytes) -> list[int]:
        """The number of tokens of each prefix of ``word``, the empty one first."""
        last, count = [b""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in self.tokens and self.stays_apart(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return count


class Split:
    """The words of many texts: ``start``/``end`` in ``joined``, and ``words`` per text.

    A special token stands between words, counts as one token and belongs to ``special``.
    """

    def __init__(self, texts: list[str], special: list[str]):
        self.joined = "\n".join(texts) + "\n"
        self.code = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.close = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind = _classes()[self.code]
        kind[self.close] = END
        self.special = np.zeros(0, np.int64)
        for token in special:
            if token in self.joined:
                at = np.array([m.start() for m in regex.finditer(regex.escape(token), self.joined)])
                kind[(at[:, None] + np.arange(len(token))).ravel()] = END
                self.special = np.append(self.special, at)
        before, after = np.append(END, kind[:-1]), np.append(kind[1:], END)
        blank = kind <= SPACE
        begins = np.where(blank, (before > SPACE) | ((after > SPACE) & (after < END)), (kind != before) & (before != BLANK))
        begins &= kind < END
        self._contract(begins, kind)
        bounds = np.flatnonzero(begins | (kind == END))
        at = np.flatnonzero(begins[bounds])
        self.start, self.end = bounds[at], bounds[at + 1]
        self.words = np.diff(np.searchsorted(self.start, self.close), prepend=0)

    def _contract(self, begins: np.ndarray, kind: np.ndarray) -> None:
        """Make words of 's, 't, 're and the like where an apostrophe begins a word."""
        marks = np.flatnonzero((self.code == ord("'")) & begins)
        for tail in _CONTRACTIONS:
            inside = marks[marks + len(tail) < len(self.code)]
            for k, letter in enumerate(tail):
                inside = inside[self.code[inside + 1 + k] == ord(letter)]
            begins[inside + 1] = False
            after = inside + 1 + len(tail)
            after = after[after < len(kind)]
            begins[after[kind[after] == LETTER]] = True

    def hashes(self) -> np.ndarray:
        padded = np.append(self.code, np.zeros(2, "<u4")).view(np.uint8)
        return hash_spans(padded, self.start * 4, (self.end - self.start) * 4)


class TokenCounter:
    """Counts tokens in batches; keeps the counts of up to ``most_words`` distinct words."""

    def __init__(self, vocabulary: Vocabulary, most_words: int = 2_000_000):
        self.vocabulary, self.most_words = vocabulary, most_words
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _word_counts(self, split: Split) -> np.ndarray:
        keys, first, back = np.unique(split.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new |= at == len(self.keys)
        counts = np.append(self.counts, 0)[at]
        counts[new] = [self.vocabulary.prefix_counts(split.joined[split.start[k]:split.end[k]].encode())[-1]
                       for k in first[new]]
        if new.any():
            if len(self.keys) > self.most_words:
                self.keys, self.counts = keys, counts
            else:
                self.keys = np.insert(self.keys, at[new], keys[new])
                self.counts = np.insert(self.counts, at[new], counts[new])
        return counts[back]

    def count(self, texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text, and the characters of its longest prefix with at most ``limit`` tokens."""
        split = Split(texts, self.vocabulary.special)
        at = np.append(split.start, split.special)
        order = np.argsort(at, kind="stable")
        at, cost = at[order], np.append(self._word_counts(split), np.ones(len(split.special), np.int64))[order]
        total = np.append(0, np.cumsum(cost))
        first = np.append(0, np.searchsorted(at, split.close))
        tokens = total[first[1:]] - total[first[:-1]]
        fits = np.array([len(t) for t in texts], np.int64)
        for k in np.flatnonzero(tokens > limit):
            crossing = int(np.searchsorted(total, total[first[k]] + limit, "right")) - 1
            begin = split.close[k] - len(texts[k])
            last = (at[crossing + 1] if crossing + 1 < first[k + 1] else split.close[k]) - begin
            fits[k] = self._fit(texts[k], at[first[k]:crossing + 1] - begin, total[first[k]:crossing + 1] - total[first[k]],
                                int(last), limit)
        return tokens, fits

    def _fit(self, text: str, starts: np.ndarray, counts: np.ndarray, last: int, limit: int) -> int:
        """The longest prefix within the limit; the word at ``starts[-1]`` crosses it and ends at ``last``."""
        prefix = PrefixTable(self.vocabulary, text[:last], starts, counts)
        return next(end for end in range(last, -1, -1) if prefix[end] <= limit)


class PrefixTable:
    """``table[i]``: the number of tokens of the first i characters, read off stored counts."""

    def __init__(self, vocabulary: Vocabulary, text: str, starts: np.ndarray | None = None,
                 counts: np.ndarray | None = None):
        self.vocabulary, self.text = vocabulary, text
        if starts is None:
            split = Split([text], vocabulary.special)
            starts = np.append(split.start, split.special)
            cost = [vocabulary.prefix_counts(text[a:b].encode())[-1] for a, b in zip(split.start, split.end)]
            order = np.argsort(starts)
            cost = np.append(np.array(cost, np.int64), np.ones(len(split.special), np.int64))[order]
            starts, counts = starts[order], np.append(0, np.cumsum(cost))[:-1]
        self.starts, self.counts, self.inner = starts, counts, {}

    def _inner(self, start: int, end: int, stop: int) -> int:
        """Tokens of the characters from ``start`` to ``end``, which belong to one word up to ``stop``."""
        if (start, stop) not in self.inner:
            word = self.text[start:stop]
            at = np.cumsum([0, *(len(c.encode()) for c in word)])
            self.inner = {(start, stop): np.array(self.vocabulary.prefix_counts(word.encode()))[at]}
        return int(self.inner[start, stop][end - start])

    def __getitem__(self, end: int) -> int:
        if not end:
            return 0
        k = int(np.searchsorted(self.starts, end, "left")) - 1
        start = int(self.starts[k])
        stop = int(self.starts[k + 1]) if k + 1 < len(self.starts) else len(self.text)
        special = next((s for s in self.vocabulary.special if self.text.startswith(s, start)), None)
        if special:
            if end == start + len(special):
                return int(self.counts[k]) + 1
            back = max(0, k - 1)  # a cut special token is plain text, joined to the word before it
            while back and self.text[int(self.starts[back])].isspace():
                back -= 1
        elif _classes()[ord(self.text[end - 1])] <= SPACE:
            back = k  # white space at the end of a text is one word, however it is split within one
            while back and _classes()[ord(self.text[int(self.starts[back]) - 1])] <= SPACE \
                    and int(self.starts[back]) - 1 >= 0 and not self._special_ends(int(self.starts[back])):
                back -= 1
            begin = int(self.starts[back])
            return int(self.counts[back]) + self._inner(begin, end, end)
        elif self.text[start] == "'" and self.text[start:end] in ("'r", "'v", "'l") and stop - start == 3:
            return int(self.counts[k]) + 2  # two words until the contraction is complete
        else:
            return int(self.counts[k]) + self._inner(start, end, stop)
        begin = int(self.starts[back])
        split = Split([self.text[begin:end]], self.vocabulary.special)
        parts = (self.text[begin + a:begin + b].encode() for a, b in zip(split.start, split.end))
        return int(self.counts[back]) + len(split.special) + sum(self.vocabulary.prefix_counts(p)[-1] for p in parts)

    def _special_ends(self, at: int) -> bool:
        return any(self.text.endswith(s, 0, at) for s in self.vocabulary.special)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``limit_chars`` of every row's whole text.

    ``limit_chars`` is the number of characters in the longest prefix with at most ``limit``
    tokens.  Null texts count as empty; repeated rows keep their own results.
    """
    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens, fits = counter.count(texts, limit)
            size = np.array([len(t.encode()) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (size, tokens, fits))],
                                             ["doc_id", "n_bytes", "n_tokens", "limit_chars"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, limit_chars long")


@cache
def _counter(definition: str) -> TokenCounter:
    """One counter for each Python worker, so that tasks share the counts of words."""
    return TokenCounter(Vocabulary(definition))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with the vocabulary ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``:
    doc_id, n_bytes, n_tokens, over_limit (more than 1,024 tokens), limit_chars."""
    limit = 1024
    counts = count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "limit_chars")
