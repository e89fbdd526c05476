"""Hashed words and shingles of whole texts, a batch at a time, in numpy.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than the ASCII
white space or other given separators; its hash is a polynomial over its bytes, taken for all words of a
block at once. Blocks hold a few texts, so memory doesn't follow the batch size;
only a single very long text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 65) & (_SAME <= 90), _SAME + 32, _SAME).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Table:
    """Powers of the polynomial's base and of its inverse, as long as any block so far."""

    up = _powers(_BASE, BLOCK_BYTES)
    down = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, end row, bytes, offsets`` for a few texts at a time; null is empty."""
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(flat):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_begins(letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the words of a block begin; ``letters`` says for each byte whether it is part of a word."""
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    edges = ends[:-1][ends[:-1] < len(letters)]
    begins[edges] |= letters[edges]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = True,
                separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in a block, and where each text's words begin and end.

    ``separators`` says for each byte whether it stands between words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    letters = ~separators[data]
    begin = word_begins(letters, ends)
    bounds = np.searchsorted(begin, ends)
    if not len(begin):
        return np.zeros(0, np.uint64), bounds
    up, down = _Table.of(len(data))
    values = _LETTER[(_LOWER if lower else _SAME)[data]] * up[:len(data)]
    values[~letters] = 0
    return mix(np.add.reduceat(values, begin) * down[begin]), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    run = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        run = run * np.uint64(_BASE) + words[i:i + n]
    return np.unique(mix(run + np.uint64(min(size, len(words)))))
