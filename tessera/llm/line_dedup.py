"""Drop lines that many documents share, keeping each in one document.

Two Bloom filters hold the hashes of lines seen in some document and of lines
seen again in another. Only lines in the second filter may repeat, so only
their 128-bit keys are shuffled, to count documents exactly and to choose the
one that keeps the line. The filters have a fixed size: when there are more
lines than they can tell apart, more lines are confirmed exactly, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, hash_slices, mix, text_chunks, word_bounds
from tessera.session import new_run_dir, write_and_reload

#: 16 MB a filter, which tells about 10 million distinct lines apart.
FILTER_BITS = 27
SLICE_BITS = 21


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """(row, number of the line in its row, first hash, second hash) of each line that has a key.

    A key is the line without white space at its ends, A-Z in lower case, if
    it has at least ``min_chars`` characters.
    """
    begin, end = word_bounds(data, offsets)
    newlines = np.flatnonzero(data == 10)
    # The line of a word, where every row starts a new line.
    row = np.searchsorted(offsets, begin, "right") - 1
    number = np.searchsorted(newlines, begin) - np.searchsorted(newlines, offsets)[row]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    begin, end, row, number = begin[first], end[np.append(first[1:], len(end)) - 1] if len(end) else end, row[first], number[first]
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = chars[end] - chars[begin] >= min_chars
    begin, end = begin[long], end[long]
    lower = LOWER[data]
    return row[long], number[long], hash_slices(lower, begin, end), hash_slices(lower, begin, end, seed=1)


def _with_row(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a ^ mix(b + row.astype(np.uint64)))


def _once_per_row(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.unique(_with_row(row, a, b), return_index=True)[1]
    return row[at], a[at], b[at]


def _places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a line in the filters."""
    shift = np.uint64(64 - FILTER_BITS)
    return (a >> shift).astype(np.uint32), (b >> shift).astype(np.uint32)


def repeated_lines_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """The filter of lines seen in more than one document, one byte for eight bits."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"], 16 << 20):
                row, _, a, b = line_keys(data, offsets, min_chars)
                _, a, b = _once_per_row(row, a, b)
                bits, count = np.unique(np.concatenate(_places(a, b)), return_counts=True)
                cuts = np.searchsorted(bits, np.arange(0, (1 << FILTER_BITS) + 1, 1 << SLICE_BITS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(cuts) - 1), pa.int32()),
                     pa.array([bits[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
                     pa.array([bits[i:j][count[i:j] > 1].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["slice", "once", "twice"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, once, twice = key[0].as_py() << SLICE_BITS, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
        for batch in batches:
            for bits, again in zip(batch["once"], batch["twice"]):
                bits = np.frombuffer(bits.as_py(), np.uint32) - start
                twice[bits[once[bits]]] = True
                once[bits] = True
                twice[np.frombuffer(again.as_py(), np.uint32) - start] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()])],
                                         names=["slice", "twice"])

    parts = docs.select("text").mapInArrow(seen, "slice int, once binary, twice binary").groupBy("slice").applyInArrow(
        merge, "slice int, twice binary").collect()
    found = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part in parts:
        at = part["slice"] << SLICE_BITS - 3
        found[at : at + (1 << SLICE_BITS - 3)] = np.frombuffer(part["twice"], np.uint8)
    return found


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that ``min_documents`` or more share.

    A shared line stays in the largest ``doc_id`` that holds it. Returns
    ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``. Null texts
    count as one empty line and come back empty. Rows with the same id are one
    document and lose the same lines; rows without an id count together as the
    smallest one.
    """
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_lines_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = repeated.value
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"], 16 << 20):
                row, _, a, b = line_keys(data, offsets, min_chars)
                row, a, b = _once_per_row(row, a, b)
                hit = np.ones(len(row), bool)
                for at in _places(a, b):
                    hit &= (bitmap[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row[hit] + first)), pa.array(a[hit].view(np.int64)), pa.array(b[hit].view(np.int64))],
                    names=["doc_id", "a", "b"])

    found = write_and_reload(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "doc_id bigint, a bigint, b bigint").distinct(),
        new_run_dir(spark, "repeated-lines"))
    shared = found.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_documents)
    dropped = (
        found.join(shared, ["a", "b"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b")).withColumnRenamed("doc_id", "of"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            n_dropped = np.zeros(len(texts), np.int64)
            n_lines = pa.array([text.count("\n") + 1 for text in texts], pa.int64())
            changed = np.flatnonzero(batch["a"].is_valid())
            for first, data, offsets in text_chunks(pa.array([texts[i] for i in changed], pa.string())):
                rows = changed[first : first + len(offsets) - 1]
                gone = batch.select(["a", "b"]).take(pa.array(rows))
                of = np.repeat(np.arange(len(rows)), gone["a"].value_lengths())
                gone = _with_row(of, *(gone[x].flatten().to_numpy().view(np.uint64) for x in "ab"))
                row, number, a, b = line_keys(data, offsets, min_chars)
                hit = np.isin(_with_row(row, a, b), gone)
                starts = np.searchsorted(row[hit], np.arange(len(rows) + 1))
                for i, at in enumerate(rows):
                    drop = set(number[hit][starts[i] : starts[i + 1]].tolist())
                    texts[at] = "\n".join(line for k, line in enumerate(texts[at].split("\n")) if k not in drop)
                    n_dropped[at] = len(drop)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), n_lines, pa.array(n_dropped)],
                                             names=["doc_id", "text", "n_lines", "n_dropped"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select("doc_id", "text", "a", "b").mapInArrow(keep, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"))


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and the SHA-256 of the text that is left."""
    kept = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
