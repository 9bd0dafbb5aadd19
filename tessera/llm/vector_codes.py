"""Compress vectors to codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors by Lloyd's method. The parts live where
their entry does: rows are dealt by (position, entry, salt), and a row packs the
parts that an owner holds, with their sums. A step of the method adds up those
sums, compares every part with the new entries where it is, and leaves it there
if its entry stays the same. Only parts that change their entry are shuffled.
The salt splits entries that many vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix
from tessera.session import new_run_dir, write_and_reload

#: Vectors for each salt, and so the most members of an entry that one row packs, about.
OWNED = 1 << 15
HELD = {"position": pa.int32(), "entry": pa.int32(), "salt": pa.int32(), "moved": pa.bool_(), "n": pa.int64(), "sums": pa.list_(pa.int64()),
        "ids": pa.binary(), "parts": pa.binary()}
HELD_DDL = "position int, entry int, salt int, moved boolean, n bigint, sums array<bigint>, ids binary, parts binary"


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry of each part, the lower one of ties, and its squared distance), exact for integers."""
    largest = int(max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0)))
    # Doubles are exact below 2 ** 53, and much faster than integers.
    kind = np.float64 if 4 * largest * largest * max(parts.shape[1], 1) < 1 << 53 else np.int64
    entries = codebook.astype(kind)
    norms = (entries * entries).sum(1)
    found, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), 1 << 13):
        some = parts[start : start + (1 << 13)].astype(kind)
        beyond = norms - 2 * (some @ entries.T)
        best = beyond.argmin(1)
        found[start : start + len(some)] = best
        distances[start : start + len(some)] = beyond[np.arange(len(some)), best] + (some * some).sum(1)
    return found, distances


def _pack(position: int, entry: np.ndarray, moved: np.ndarray, ids: np.ndarray, parts: np.ndarray, salts: int) -> pa.RecordBatch:
    """A row for each owner of the given parts, which are all of one position."""
    salt = (mix(ids.view(np.uint64)) % np.uint64(salts)).astype(np.int64)
    order = np.lexsort((salt, entry, moved))
    key = np.stack([entry, salt, moved])[:, order]
    starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0))[: len(order)])
    ends = np.append(starts[1:], len(order)).astype(np.int64)
    ids, parts, key = ids[order], parts[order], key[:, starts]
    sums = np.add.reduceat(parts.astype(np.int64), starts) if parts.size else np.zeros((len(starts), 0), np.int64)
    columns = [np.full(len(starts), position), key[0], key[1], key[2].astype(bool), ends - starts, list(sums),
               [ids[a:b].tobytes() for a, b in zip(starts, ends)], [parts[a:b].tobytes() for a, b in zip(starts, ends)]]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, HELD.values())], names=list(HELD))


def _unpack(batches: Iterator[pa.RecordBatch], kind: np.dtype, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(position, entry that held each part, ids, parts), some 100,000 parts at a time."""
    for batch in batches:
        positions, entries, sizes = (batch[c].to_numpy() for c in ("position", "entry", "n"))
        order = np.lexsort((np.cumsum(sizes) // (OWNED * 4), positions))
        runs = np.stack([positions, np.cumsum(sizes) // (OWNED * 4)])[:, order]
        for at in np.split(order, np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(0)) + 1):
            if len(at):
                ids, parts = (np.frombuffer(b"".join(batch[c][i].as_py() for i in at.tolist()), t) for c, t in (("ids", np.int64), ("parts", kind)))
                yield int(positions[at[0]]), np.repeat(entries[at], sizes[at]), ids, parts.reshape(len(ids), width)


def _members(held: DataFrame) -> DataFrame:
    """All members: those that stayed are read where they are, those with a new entry go to its owner."""
    columns = ["position", "entry", "salt", "n", "ids", "parts"]
    moved = held.filter("moved").select(columns).repartition("position", "entry", "salt")
    return held.filter("not moved").select(columns).unionByName(moved)


def _means(held: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The mean of each entry's members, rounded down; entries without members stay.

    One row for each number in the codebooks comes back, however many vectors there are.
    """
    new = codebooks.copy()
    sums = held.select("position", "entry", "n", F.posexplode("sums").alias("at", "total")).groupBy("position", "entry", "at")
    for row in sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[row["position"], row["entry"], row["at"]] = row["total"] // row["n"]
    return new


def compress_vectors(rows: DataFrame, vector: str, order: list[str], scale: int = 1024, positions: int = 4, entries: int = 256,
                     steps: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(``rows`` without the vector, with ``codes`` and ``error``; the codebooks by position, entry and component).

    Components become integers, floor(``scale`` * x), and vectors are cut into
    ``positions`` equal parts. The parts of the first ``entries`` vectors by
    ``order`` (missing values last, ties by the vector) are the first codebooks.
    In each of ``steps`` steps the parts go to their nearest entry, and each
    entry becomes the mean of its parts. ``codes`` has the nearest entry of each
    part in the end, and ``error`` the sum of squared distances to them.

    Rows whose vector is null or holds null or non-finite components are left
    out. Repeated rows count and are coded each. Vectors that are shorter than
    the longest one, or that can't be cut evenly, count as if zeros followed.
    Components beyond 2 ** 29 after scaling raise an error, as their squares
    don't fit. Without vectors there are no rows, and the codebooks are empty.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "vector-codes")
    others = [c for c in rows.columns if c != vector]
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = rows.filter(F.col(vector).isNotNull() & finite)
    # Written once, so that ids stay the same when a lost task runs again.
    vectors = write_and_reload(usable.select(F.monotonically_increasing_id().alias("_id"), numbers.alias("_vector"), F.struct(*others).alias("_row")), f"{folder}/vectors")
    n, length, largest = vectors.agg(F.count("*"), F.max(F.size("_vector")), F.max(F.array_max(F.transform("_vector", F.abs)))).first()
    if (largest or 0) > 1 << 29:
        raise ValueError(f"{vector} has components beyond {(1 << 29) // scale}")
    width, kind = -(-(length or 0) // positions), np.dtype(np.int16 if (largest or 0) < 1 << 15 else np.int32)
    salts = n // OWNED + 1

    first = vectors.orderBy(*[F.col("_row")[c].asc_nulls_last() for c in order], "_vector", "_id").limit(entries).select("_vector").collect()
    codebooks = np.zeros((len(first), positions * width), np.int64)
    for row, (values,) in zip(codebooks, first):
        row[: len(values)] = values
    codebooks = codebooks.reshape(len(first), positions, width).transpose(1, 0, 2)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All parts to their first owners."""
        for batch in batches:
            ids, lists = batch["_id"].to_numpy(), batch["_vector"]
            sizes = lists.value_lengths().to_numpy()
            table = np.zeros((len(ids), positions * width), kind)
            table[np.arange(positions * width) < sizes[:, None]] = lists.flatten().to_numpy()
            for position, codebook in enumerate(codebooks):
                parts = table[:, position * width : (position + 1) * width]
                yield _pack(position, nearest_entries(parts, codebook)[0], np.ones(len(ids), bool), ids, parts, salts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members with the new entries, which they stay with or leave for."""
        for position, home, ids, parts in _unpack(batches, kind, width):
            entry = nearest_entries(parts, codebooks[position])[0]
            yield _pack(position, entry, entry != home, ids, parts, salts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, _, ids, parts in _unpack(batches, kind, width):
            entry, error = nearest_entries(parts, codebooks[position])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), position, np.int32)), pa.array(entry.astype(np.int32)), pa.array(error)],
                                             names=["_id", "position", "entry", "error"])

    for step in range(steps):
        moves = vectors.select("_id", "_vector").mapInArrow(send, HELD_DDL) if step == 0 else _members(held).mapInArrow(compare, HELD_DDL)
        held = write_and_reload(moves, f"{folder}/step-{step}")
        codebooks = _means(held, codebooks)

    coded = _members(held).mapInArrow(encode, "_id bigint, position int, entry int, error bigint").groupBy("_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]).alias("codes"), F.sum("error").alias("error"))
    return vectors.select("_id", "_row").join(coded, "_id").select("_row.*", "codes", "error"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of all embeddings of its label."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(rows, "embedding", ["vec_id"])
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = write_and_reload(coded, new_run_dir(spark, "embedding-codes"))
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
