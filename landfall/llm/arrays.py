"""NumPy views of Arrow text columns: words, hashes and sums per document.

Texts of a batch are laid end to end in one byte buffer, each followed by a line break, so
one vectorised pass serves all of them.  A word is a run of bytes other than space and
U+0009 to U+000D, unless ``Texts`` is told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit load.
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PADDING = 8


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(total):
            limit = (total[first - 1] if first else 0) + max_bytes
            last = max(first + 1, int(np.searchsorted(total, limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_spans(buffer: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time.  ``buffer`` ends in padding."""
    lanes = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))
    h = mix((lanes[start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _MULTIPLIER)
    left = np.flatnonzero(size > 8)
    done = 8
    while len(left):
        part = lanes[start[left] + done] & _KEEP[np.minimum(size[left] - done, 8)]
        h[left] = mix(h[left] * _MULTIPLIER + part)
        done += 8
        left = left[size[left] > done]
    return h


class Texts:
    """The texts of one batch as bytes, with the words of each.

    ``data``: all bytes; ``begin``/``end``: byte range of each text, without the line break
    behind it; ``start``/``size``: byte range of each word; ``first``: index of each text's
    first word, with the number of all words at the end.  Null texts count as empty.  ``between``
    marks the bytes that part words; the line break must be one.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = SPACE):
        joined = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""),
                                             pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
        self.data = np.concatenate([raw, np.zeros(_PADDING, np.uint8)])
        offsets = offsets - offsets[0]
        self.begin, self.end = offsets[:-1], offsets[1:] - 1
        self.space = between[raw]
        edges = np.flatnonzero(np.diff(self.space, prepend=True))
        self.start = edges[::2]
        self.size = edges[1::2] - self.start
        self.first = np.append(np.searchsorted(self.start, self.begin), len(self.start))
        self.words = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.begin)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.words)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.size)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are marked; ``marked`` covers ``data`` without padding."""
        at = np.flatnonzero(marked)
        return np.searchsorted(at, self.end) - np.searchsorted(at, self.begin)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= _MULTIPLIER
        total += hashes[k:k + n]
    return mix(total)


def inside(first: np.ndarray, width: int) -> np.ndarray:
    """Of the windows over all words of a batch, those that lie within one text."""
    n = int(first[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    crossing = np.zeros(n + 1, np.int64)
    for edge in first[1:-1]:
        crossing[max(0, edge - width + 1)] += 1
        crossing[min(n, edge)] -= 1
    return np.cumsum(crossing[:-1]) == 0


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
