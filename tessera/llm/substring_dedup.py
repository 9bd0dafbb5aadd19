"""Remove passages that an earlier document holds, by a depth-limited radix sort.

Every string of ``DEPTH`` bytes (a window) is compared, but not all of them
are sorted. The 16-byte gram with the least hash in a window is its anchor;
equal windows have equal anchors at equal places, and neighbouring windows
mostly share theirs. So:

1. Anchors are counted over all documents. Most occur once, and their windows
   are done: this is the first radix pass, with the anchor as digit.
2. The bytes around repeated anchors are gathered, each different stretch once
   with its smallest document. Their windows are sorted by eight bytes at a
   time, most significant first, dropping those that stand alone, until
   ``DEPTH`` bytes are used. Groups that are left are the repeated windows.
3. A stretch is stored if it repeats or holds windows of an earlier document.
   Documents look their stretches up and lose all bytes of those windows.

Copies meet only as one stretch per task, so large groups of copies cost no
more than small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.array_store import HEAD, ArrayStore, HashTables, blob_rows, bucket_count, buckets_of, joined
from tessera.llm.words import hash_slices, mix, text_chunks
from tessera.session import new_run_dir

DEPTH = 50
GRAM = 16
#: Windows that can share an anchor.
REACH = DEPTH - GRAM + 1
#: A stretch is at most this long; padded to whole digits.
WIDTH = -(-(DEPTH + REACH - 1) // 8) * 8
#: Bytes looked at together; small enough for the processor's cache.
BLOCK = 1 << 17
#: Anchors or stretches gathered before they are shuffled.
HELD_ANCHORS, HELD_STRETCHES = 1_500_000, 200_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
NO_ID = np.iinfo(np.int64).min


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: (first byte, windows, place of the anchor, its hash)."""
    found = []
    padded = np.concatenate([data, np.zeros(GRAM + REACH, np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes to the end of the text
    for at in range(0, len(data), BLOCK):
        end = min(at + BLOCK, len(data))
        inside = left[at:end] >= DEPTH
        if not inside.any():
            continue
        gram = eight[at : end + REACH - 1] * _A + eight[at + 8 : end + REACH + 7] * _B
        gram = (gram ^ (gram >> np.uint64(29))) * _B
        # The least hash, and of equal ones the first place.
        least = (gram >> np.uint64(20) << np.uint64(20)) | np.arange(len(gram), dtype=np.uint64)
        size = 1
        while size * 2 <= REACH:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < REACH:
            least = np.minimum(least[: size - REACH], least[REACH - size :])
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        new = np.append(True, anchor[1:] != anchor[:-1])
        new[1:] |= ~inside[:-1]
        first = np.flatnonzero(new & inside)
        ends = np.flatnonzero(np.append((new | ~inside)[1:], True) & inside) + 1
        found.append((first + at, ends - first, anchor[first] - first, mix(gram[anchor[first]])))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(map(np.concatenate, zip(*found)))


def stretch_keys(data: np.ndarray, first: np.ndarray, windows: np.ndarray, place: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Hashes of whole stretches, ordered by the first 20 bits of their anchors."""
    whole = hash_slices(data, first, first + windows + DEPTH - 1)
    return (anchor >> HEAD << HEAD) | (mix(whole + place.astype(np.uint64)) >> np.uint64(20))


def find_repeats(docs: DataFrame, folder: str, buckets: int) -> None:
    """Store the stretches of ``docs`` (``doc_id``, ``text``) that hold repeated windows."""
    store = ArrayStore(folder)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                held.append(stretches(data, offsets)[3])
                if sum(map(len, held)) >= HELD_ANCHORS:
                    yield anchors_of(held)
                    held = []
        if held:
            yield anchors_of(held)

    def anchors_of(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, count = np.unique(np.concatenate(held), return_counts=True)
        rows = blob_rows(buckets_of(keys, buckets), buckets, keys)
        again = keys[count > 1]
        cuts = np.searchsorted(buckets_of(again, buckets), np.arange(buckets + 1))
        return rows.append_column("b", pa.array([again[cuts[i] : cuts[i + 1]].tobytes() for i in rows["bucket"].to_pylist()], pa.binary()))

    def keep_repeated(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        keys, count = np.unique(joined(batches, "a", np.uint64), return_counts=True)
        store.write(f"anchors-{key[0].as_py()}", np.union1d(keys[count > 1], joined(batches, "b", np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32())], names=["bucket"])

    docs.select("text").mapInArrow(count_anchors, "bucket int, a binary, b binary").groupBy("bucket").applyInArrow(
        keep_repeated, "bucket int").collect()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held = HashTables(folder, buckets), []
        for batch in batches:
            ids = _ids(batch)
            for row, data, offsets in text_chunks(batch["text"]):
                first, windows, place, anchor = stretches(data, offsets)
                order = np.argsort(anchor)
                order = np.sort(order[tables.find(anchor[order], "anchors", None)[:, 0] > 0])
                first, windows, place, anchor = first[order], windows[order], place[order], anchor[order]
                doc = ids[row + np.searchsorted(offsets, first, "right") - 1]
                key = stretch_keys(data, first, windows, place, anchor)
                padded = np.append(data, np.zeros(WIDTH, np.uint8))
                shape = place.astype(np.uint8), windows.astype(np.uint8)
                kept = _distinct(key, doc, np.zeros(len(key), bool))
                at = kept[1]
                text = padded[first[at][:, None] + np.arange(WIDTH)]
                text[np.arange(WIDTH) >= (windows[at] + DEPTH - 1)[:, None]] = 0
                held.append((kept[0], kept[2], kept[3], anchor[at], *(x[at] for x in shape), text))
                if sum(len(x[0]) for x in held) >= HELD_STRETCHES:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        key, doc, many, anchor, place, windows, text = map(np.concatenate, zip(*held))
        key, at, doc, many = _distinct(key, doc, many)
        rows = blob_rows(buckets_of(key, buckets), buckets, key, doc, many, anchor[at], place[at], windows[at], text[at])
        return rows.set_column(7, "g", pa.array([pa.compress(x.as_py(), "zstd", asbytes=True) for x in rows["g"]], pa.binary()))

    def sort_windows(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        kinds = (np.uint64, np.int64, bool, np.uint64, np.uint8, np.uint8)
        stretch, doc, many, anchor, place, windows = (joined(batches, c, t) for c, t in zip("abcdef", kinds))
        text = np.frombuffer(b"".join(
            pa.decompress(text.as_py(), len(each.as_py()) * WIDTH, "zstd", asbytes=True)
            for batch in batches for text, each in zip(batch["g"], batch["f"])), np.uint8)
        stretch, at, doc, many = _distinct(stretch, doc, many)
        earlier = earlier_windows(doc, anchor[at], place[at], windows[at], text.reshape(-1, WIDTH)[at])
        used = many | (earlier > 0)
        store.write(f"stretches-{key[0].as_py()}", stretch[used])
        store.write(f"owners-{key[0].as_py()}", np.stack([doc[used], earlier[used].astype(np.int64)], 1))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32())], names=["bucket"])

    docs.select("doc_id", "text").mapInArrow(gather, "bucket int, a binary, b binary, c binary, d binary, e binary, f binary, g binary").groupBy(
        "bucket").applyInArrow(sort_windows, "bucket int").collect()


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch["doc_id"], NO_ID).to_numpy()


def _distinct(key: np.ndarray, doc: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Equal stretches as one: (key, a place of it, its smallest document, whether it has several)."""
    order = np.lexsort((doc, key))
    key, doc, many = key[order], doc[order], many[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(starts):
        return key, order, doc, many
    last = np.append(starts[1:], len(key)) - 1
    return key[starts], order[starts], doc[starts], np.logical_or.reduceat(many, starts) | (doc[last] != doc[starts])


def earlier_windows(doc: np.ndarray, anchor: np.ndarray, place: np.ndarray, windows: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each stretch, a bit for every window that an earlier document than its own also holds."""
    result = np.zeros(len(doc), np.uint64)
    if not len(doc):
        return result
    # A part of the anchors at a time, to bound the memory for their windows.
    order = np.argsort(anchor)
    cuts = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    parts = np.unique(np.append(cuts[np.searchsorted(cuts, np.arange(0, len(order), 20_000), "right") - 1], len(order)))
    digits = [*range(0, DEPTH - 8, 8), DEPTH - 8]
    for a, b in zip(parts[:-1], parts[1:]):
        own = order[a:b]
        of = np.repeat(own, windows[own])
        number = np.arange(len(of)) - np.repeat(np.cumsum(windows[own], dtype=np.int64) - windows[own], windows[own])
        group = anchor[of] + (place[of].astype(np.int64) - number).astype(np.uint64) * _A
        flat = np.append(text.reshape(-1), np.zeros(8, np.uint8))
        eight = np.ndarray(len(flat) - 7, np.uint64, flat, strides=(1,))
        for digit in [None, *digits]:
            if digit is not None:
                group = mix(group.astype(np.uint64) * _A ^ eight[of * WIDTH + number + digit])
            group = pd.factorize(group)[0]
            again = np.bincount(group)[group] > 1
            of, number, group = of[again], number[again], group[again]
            if not len(of):
                break
        if len(of):
            smallest = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, group, doc[of])
            hit = smallest[group] < doc[of]
            np.bitwise_or.at(result, of[hit], np.uint64(1) << number[hit].astype(np.uint64))
    return result


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the passages that earlier documents hold.

    Texts are UTF-8 bytes; a null text is empty. Every byte goes that lies in
    a string of ``DEPTH`` bytes which also starts in a document with a smaller
    id. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the other bytes, which may start or end inside a
    character. Rows with the same id are one document; rows without an id come
    before all others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    folder, buckets = new_run_dir(docs.sparkSession, "repeated-passages"), bucket_count(docs)
    find_repeats(docs, folder, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables(folder, buckets)
        for batch in batches:
            ids = _ids(batch)
            for row, data, offsets in text_chunks(batch["text"]):
                gone = covered(tables, ids[row : row + len(offsets) - 1], data, offsets)
                total = np.append(0, np.cumsum(gone))[offsets]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                texts_begin = offsets[:-1][np.diff(offsets) > 0]
                begins[texts_begin] = gone[texts_begin]
                spans = np.append(0, np.cumsum(begins))[offsets]
                kept, ends = data[~gone].tobytes(), offsets - total
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(offsets) - 1), *(pa.array(np.diff(x)) for x in (offsets, total, spans)),
                     pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def covered(tables: HashTables, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for each byte inside a window that an earlier document holds."""
    first, windows, place, anchor = stretches(data, offsets)
    key = stretch_keys(data, first, windows, place, anchor)
    order = np.argsort(key)
    hit = tables.find(key[order], "stretches", None)[:, 0] > 0
    order = order[hit]
    owner, earlier = np.ascontiguousarray(tables.find(key[order], "stretches", "owners", np.int64, 2).T)
    first, windows = first[order], windows[order]
    mine = ids[np.searchsorted(offsets, first, "right") - 1] == owner
    of = np.repeat(np.arange(len(order)), windows)
    number = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    out = ~mine[of] | (earlier.view(np.uint64)[of] >> number.astype(np.uint64) & np.uint64(1)).astype(bool) if len(of) else np.zeros(0, bool)
    change = np.zeros(len(data) + 1, np.int64)
    starts = first[of[out]] + number[out]
    change[starts] += 1
    change[starts + DEPTH] -= 1
    return np.cumsum(change)[:-1] > 0


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and passages that every document loses, and the SHA-256 of what it keeps."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
