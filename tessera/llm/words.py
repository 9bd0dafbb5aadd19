"""Words of whole text columns as NumPy arrays, for use inside Arrow batches.

A word is a maximal run of characters other than space and the controls
``\\t \\n \\v \\f \\r``. Those are single bytes in UTF-8, so words are cut and
hashed straight from the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Maps the bytes of A-Z to a-z and leaves the others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * _B
    h = (h ^ (h >> np.uint64(29))) * _A
    return h ^ (h >> np.uint64(32))


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals from À to Þ in lower case."""
    lower = LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    lower[capital] += 32
    return lower


def text_chunks(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``max_bytes``.

    Null texts count as empty. A row is never split, so a longer text is a
    chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every lower-cased word, and where each row's words start.

    The second array has one entry more than there are rows, like ``offsets``.
    """
    begin, end = word_bounds(data, offsets)
    rows = np.searchsorted(begin, offsets)
    return hash_slices(LOWER[data], begin, end), rows


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses from one row to the next."""
    word = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = cut[:-1].copy(), cut[1:].copy()
    first[1:] |= ~word[:-1]
    last[:-1] |= ~word[1:]
    return np.flatnonzero(word & first), np.flatnonzero(word & last) + 1


def hash_slices(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """The 64-bit hash of every slice ``data[begin:end]``; other seeds give independent hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    size = end - begin
    h = (size.astype(np.uint64) + np.uint64(seed << 40)) * _A
    at = np.arange(len(begin))
    done = 0
    while len(at):
        left = size[at] - done
        h[at] = mix(h[at] ^ (eight[begin[at] + done] & _KEEP[np.minimum(left, 8)]))
        done += 8
        at = at[left > 8]
    return h
