"""Arrays of 64-bit hashes: packed for shuffles, and kept in the shared folder.

Tasks gather hashes in NumPy and shuffle them as one packed row per bucket.
Merged arrays are stored sorted, a file per bucket, where workers map them
into memory to look hashes up. The bucket follows from the top 20 bits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix

HEAD = np.uint64(44)


def bucket_count(docs: DataFrame, text: str = "text", bytes_each: int = 16 << 20) -> int:
    """Into how many parts to deal what is gathered from the texts, so that a part's size stays the same."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // bytes_each) + docs.sparkSession.sparkContext.defaultParallelism


def buckets_of(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys >> HEAD) * np.uint64(n) >> np.uint64(20)).astype(np.int64)


def blob_rows(bucket: np.ndarray, n: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its part of the arrays, which are in order of ``bucket``."""
    cuts = np.searchsorted(bucket, np.arange(n + 1))
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32())] + [pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in some], pa.binary()) for x in arrays],
        names=["bucket", *"abcdefg"[: len(arrays)]])


def joined(batches: Iterator[pa.RecordBatch], column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for batch in batches for x in batch[column]), dtype)


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal keys as one: (keys in order, a place of each, and the sums of their values)."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return (keys[starts], order[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values))


class ArrayStore:
    """Arrays by name below a folder, which may be a path or the URI of a remote store.

    Writing replaces whole files, so repeated tasks do no harm.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, name: str, array: np.ndarray) -> None:
        files, path = fs.FileSystem.from_uri(self.folder)
        files.create_dir(path, recursive=True)
        part = f"{path}/{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
        files.move(part, f"{path}/{name}")

    def read(self, name: str, dtype) -> np.ndarray:
        """The array, mapped; a remote file is first copied to an unnamed local one."""
        files, path = fs.FileSystem.from_uri(self.folder)
        path = f"{path}/{name}"
        if files.get_file_info(path).size == 0:
            return np.zeros(0, dtype)
        if isinstance(files, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with tempfile.TemporaryFile() as copy, files.open_input_stream(path) as source:
            while block := source.read(8 << 20):
                copy.write(block)
            copy.flush()
            return np.memmap(copy, dtype, "r")


class HashTables:
    """Sorted hash arrays of an ``ArrayStore``, with values beside them."""

    def __init__(self, folder: str, buckets: int):
        self.store, self.buckets = ArrayStore(folder), buckets
        self.arrays: dict[str, np.ndarray] = {}

    def array(self, name: str, dtype) -> np.ndarray:
        """A stored array, mapped once; empty if there is none of that name."""
        if name not in self.arrays:
            try:
                self.arrays[name] = self.store.read(name, dtype)
            except FileNotFoundError:  # nothing fell into this bucket
                self.arrays[name] = np.zeros(0, dtype)
        return self.arrays[name]

    def find(self, keys: np.ndarray, names: str, values: str | None, dtype=np.int64, width: int = 1) -> np.ndarray:
        """The stored values of sorted ``keys``, 0 where there are none; 1 for those found if no values are stored."""
        out = np.zeros((len(keys), width), np.int64)
        cuts = np.searchsorted(buckets_of(keys, self.buckets), np.arange(self.buckets + 1))
        for bucket in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[bucket], cuts[bucket + 1])
            stored = self.array(f"{names}-{bucket}", np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[part])
                out[part][hit] = self.array(f"{values}-{bucket}", dtype).reshape(-1, width)[at[hit]] if values else 1
        return out

    def of_ids(self, ids: np.ndarray, name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(whether each id is in a table of ``store_by_id``, its values)."""
        keys = id_keys(ids)
        order = np.argsort(keys)
        back = np.argsort(order)
        found = self.find(keys[order], name, None)[back, 0] > 0
        return found, self.find(keys[order], name, f"{name}_values", np.int64, width)[back] if width else np.zeros((len(ids), 0), np.int64)


def id_keys(ids: np.ndarray) -> np.ndarray:
    """Hashes of integer ids; different ids have different hashes."""
    return mix(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def store_by_id(rows: DataFrame, folder: str, buckets: int, name: str) -> None:
    """Store a table of longs by the ids in its first column, for ``HashTables.of_ids``.

    Of rows with the same id, the one that sorts first is kept.
    """
    width = len(rows.columns) - 1
    store = ArrayStore(folder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.stack([column.to_numpy() for column in batch.columns], 1)
            table = table[np.argsort(id_keys(table[:, 0]))]
            yield blob_rows(buckets_of(id_keys(table[:, 0]), buckets), buckets, table)

    def write(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unique(joined(batches, "a", np.int64).reshape(-1, width + 1), axis=0)
        table = table[np.append(True, table[1:, 0] != table[:-1, 0])]
        keys = id_keys(table[:, 0])
        order = np.argsort(keys)
        store.write(f"{name}-{key[0].as_py()}", keys[order])
        store.write(f"{name}_values-{key[0].as_py()}", table[order, 1:])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32())], names=["bucket"])

    rows.mapInArrow(pack, "bucket int, a binary").groupBy("bucket").applyInArrow(write, "bucket int").collect()
