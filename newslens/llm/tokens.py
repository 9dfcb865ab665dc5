"""Word and shingle hashing for the operators that compare texts inside tasks.

Words are maximal runs of bytes other than ASCII white space, which is what
``bytes.split`` returns.  Every word is hashed once per worker and kept in a
bounded dictionary; hashes of word sequences are then computed for a whole
batch of texts with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Words kept per Python worker; the dictionary is emptied when it is full.
MAX_KEPT_WORDS = 300_000
#: Text handled at a time inside a task.
SLICE_BYTES = 4 << 20
_FACTOR = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hash of every word of ``text``, in order; none for null."""
    words = text.split() if text else []
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` entries, by joining runs of half the length."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)

    def runs(n: int) -> np.ndarray:
        if n == 1:
            return hashes
        half = runs(n // 2)
        factor = np.uint64(pow(_FACTOR, n // 2, 1 << 64))
        joined = half[: len(half) - n // 2] * factor + half[n // 2 :]
        if n % 2:
            joined = joined[: len(hashes) - n + 1] * np.uint64(_FACTOR) + hashes[n - 1 :]
        return joined

    return mixed(runs(length))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each, one row at least."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        part = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def runs_of_equal(values: np.ndarray) -> np.ndarray:
    """Start of every run of equal neighbours, and the length of ``values`` at the end."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


def found_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
