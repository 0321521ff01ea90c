"""Structure statistics of whole texts, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import Texts, covered, inside, mix, slices, windows

#: Words in a window whose repetition within one text counts as repeated text.
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_punctuation", "n_stutters")

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_FOLLOWING = (_BYTES & 0xC0) == 0x80


def _lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words in windows that occur at least twice in that text."""
    keys = windows(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(inside(texts.first, REPEAT_WINDOW))
    if not len(at):
        return np.zeros(len(texts), np.int64)
    keys = mix(keys[at] + texts.owner()[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = at[order[np.append(same, False) | np.append(False, same)]]
    total = np.append(0, np.cumsum(covered(repeated, REPEAT_WINDOW, len(hashes))))
    return total[texts.first[1:]] - total[texts.first[:-1]]


def _stutters(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words that equal the word before them."""
    at = np.flatnonzero((hashes[1:] == hashes[:-1]) & inside(texts.first, 2))
    return np.searchsorted(at, texts.first[1:]) - np.searchsorted(at, texts.first[:-1])


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS``, one value per text."""
    hashes = texts.hashes()
    raw = texts.data[:-8]
    lines = np.array([_lines(texts.data[a:b].tobytes()) for a, b in zip(texts.begin, texts.end)],
                     np.int64).reshape(-1, 2)
    return {
        "n_words": texts.words,
        "word_chars": texts.count(~(texts.space | _FOLLOWING[raw])),
        "n_symbols": texts.count(_SYMBOL[raw]),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": _repeated_words(texts, hashes),
        "n_lines": lines[:, 0],
        "n_upper": texts.count(_UPPER[raw]),
        "n_digits": texts.count(_DIGIT[raw]),
        "n_punctuation": texts.count(_PUNCTUATION[raw]),
        "n_stutters": _stutters(texts, hashes),
    }


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with the ``COUNTS`` of its whole text; a null text counts as empty.

    Repeated keys and null keys keep their rows; other columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(counts[name], pa.int64()) for name in COUNTS)], ["key", *COUNTS])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(count, f"key {kind}, " + ", ".join(f"{name} long" for name in COUNTS))
    return found.withColumnRenamed("key", key)
