"""Sorted hash arrays that store half of each 64-bit hash.

The hashes of a bucket are spread evenly and sorted. Their first bits name a
slot of about ten entries, and a list of where slots begin says which entries
share them, so that only the 32 bits after those are stored. A hash that was
never stored is taken for another one about three times in a thousand million.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.array_store import ArrayStore, HashTables, buckets_of
from tessera.llm.words import mix


def write_hashes(store: ArrayStore, name: str, keys: np.ndarray, values: np.ndarray | None = None, values_name: str = "") -> None:
    """Store different ``keys``, and beside them a row of ``values`` for each."""
    spread = mix(keys)
    order = np.argsort(spread)
    spread = spread[order]
    bits = max(1, len(keys).bit_length() - 4)
    starts = np.searchsorted(spread >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    rests = (spread >> np.uint64(32 - bits)).astype(np.uint32)
    store.write(name, np.concatenate([np.array([bits], np.uint32), starts.astype(np.uint32), rests]))
    if values is not None:
        store.write(values_name, values[order])


def places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The row of each key in a stored table, -1 for those not in it."""
    first = 2 + (1 << int(table[0]))
    starts, rests = table[1:first], table[first:]
    if not len(rests):
        return np.full(len(keys), -1)
    spread = mix(keys)
    slot = (spread >> np.uint64(64 - int(table[0]))).astype(np.int64)
    rest = (spread >> np.uint64(32 - int(table[0]))).astype(np.uint32)
    low, end = starts[slot].astype(np.int64), starts[slot + 1].astype(np.int64)
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        less = (low < high) & (rests[np.minimum(middle, len(rests) - 1)] < rest)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return np.where((low < end) & (rests[np.minimum(low, len(rests) - 1)] == rest), low, -1)


class ShortHashTables(HashTables):
    """Look up tables of ``write_hashes``, a file per bucket of the hashes."""

    def find(self, keys: np.ndarray, names: str, values: str | None, dtype=np.int64, width: int = 1) -> np.ndarray:
        out = np.zeros((len(keys), width), np.int64)
        cuts = np.searchsorted(buckets_of(keys, self.buckets), np.arange(self.buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[bucket], cuts[bucket + 1])
            table = self.array(f"{names}-{bucket}", np.uint32)
            if len(table):
                at = places(table, keys[part])
                hit = np.flatnonzero(at >= 0)
                if len(hit):
                    out[part][hit] = self.array(f"{values}-{bucket}", dtype).reshape(-1, width)[at[hit]] if values else 1
        return out
