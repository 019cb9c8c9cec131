"""Words, lines and their hashes for whole Arrow columns of text at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LINE_FEED = np.arange(256) == 10

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
#: A random value for each byte; in LOWER, those of A-Z equal those of a-z.
EXACT = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]
_STEPS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Powers are kept for so many positions; those further on are products of two.
_KEPT_POWERS = 1 << 16
_powers: dict[int, np.ndarray] = {}


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; a null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield at, whole[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def tokens(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row of every longest run of bytes other than ``separators``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~separators[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(offsets, starts, side="right") - 1


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    def first(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    if base not in _powers:
        _powers[base] = first(base, _KEPT_POWERS)
    blocks = first(pow(base, _KEPT_POWERS, 1 << 64), -(-n // _KEPT_POWERS))
    return np.multiply.outer(blocks, _powers[base]).ravel()[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each [start, end); spans are in order, apart and not empty."""
    if not len(starts):
        return np.zeros(0, values.dtype)
    return np.add.reduceat(np.append(values, values.dtype.type(0)), np.column_stack([starts, ends]).ravel())[::2]


def token_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each token's bytes, the same wherever the token stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = span_sums(table[data] * _power(_BASE, len(data)), starts, ends)
    return mixed(sums * _power(pow(_BASE, -1, 1 << 64), len(data))[starts])


def grams(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each word and the ``width`` - 1 words after it, whatever text they belong to."""
    padded = np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total += padded[k:k + len(words)] * _STEPS[k]
    return mixed(total)


def words_left(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.cumsum(np.bincount(rows, minlength=n_rows))[rows] - np.arange(len(rows))


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a row, and their first words' positions.

    A row with fewer words, but at least one, has the whole sequence as its only shingle.
    """
    n_words = np.bincount(rows, minlength=n_rows)
    first = np.cumsum(n_words) - n_words
    left = (first + n_words)[rows] - np.arange(len(rows))
    at = np.flatnonzero((left >= width) | (np.arange(len(rows)) == first[rows]))
    left = left[at]
    padded = np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total += np.where(left > k, padded[at + k], np.uint64(0)) * _STEPS[k]
    return mixed(total), at
