"""Comma-separated files as records, each file read by many tasks.

Text in quotes may hold line breaks, so the place of a line does not tell whether
it starts a record. A first pass notes for each block of a file how it ends,
whether or not it starts inside quotes; from that follows how each block really
starts. A second pass joins lines to records. A record belongs to the block in
which it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Block = tuple[int, int]

_TEXT = r'(?:[^"]|"")*'
_AFTER_QUOTE = r'(?:[^",][^,]*)?'
_FIELDS = rf'(?:(?:[^",][^,]*|"{_TEXT}"{_AFTER_QUOTE}|),)*'
#: Lines that leave a quote open, if they start a record and if they start inside quotes.
_OPENS = rf'^{_FIELDS}"{_TEXT}$'
_STAYS_OPEN = rf'^{_TEXT}(?:"{_AFTER_QUOTE},{_FIELDS}"{_TEXT})?$'

#: Longest end of a record, in bytes, that the first pass returns for every block.
SHORT = 1 << 16


def open_after(lines: pa.Array, inside: bool) -> np.ndarray:
    """Whether a quote is open after each line, if the first one starts inside quotes or not."""
    opens, stays = (pc.match_substring_regex(lines, regex).to_numpy(zero_copy_only=False) for regex in (_OPENS, _STAYS_OPEN))
    # Other lines leave a quote as it is, or turn open to closed and closed to open.
    turns = np.cumsum(opens & ~stays) % 2 == 1
    last = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    return np.where(last < 0, inside, opens[last] ^ turns[last]) ^ turns


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Iterator[pa.Array]]]:
    """The lines of each block, in some arrays."""
    def pieces() -> Iterator[tuple[Block, pa.Array]]:
        for batch in batches:
            file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
            cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(file)]):
                if a < b:
                    yield (int(file[a]), int(start[a])), batch["line"].slice(a, b - a)

    for block, parts in groupby(pieces(), lambda piece: piece[0]):
        yield block, (lines for _, lines in parts)


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines), b"\n")


def _block_ends(lines: DataFrame, longest: int | None) -> dict[Block, tuple]:
    """For each block: whether a quote is open after it if none was before, and if one was; whether
    a record open before it ends in it; and the text up to there, if not longer than ``longest``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), parts in _blocks(batches):
            after_closed, after_open, ended, head, size = False, True, False, [], 0
            for part in parts:
                after_closed = bool(open_after(part, after_closed)[-1])
                after = open_after(part, after_open)
                if not ended:
                    closed = np.flatnonzero(~after)
                    ended = len(closed) > 0
                    text = part[: closed[0] + 1] if ended else part
                    size += pc.sum(pc.binary_length(text)).as_py() + len(text)
                    if longest is None or size <= longest:
                        head += text.to_pylist()
                after_open = bool(after[-1])
            short = longest is None or size <= longest
            row = {"file": file, "start": start, "after_closed": after_closed, "after_open": after_open, "ended": ended, "head": b"\n".join(head) if short else None}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("file", pa.int64()), ("start", pa.int64()), ("after_closed", pa.bool_()), ("after_open", pa.bool_()), ("ended", pa.bool_()), ("head", pa.binary())]))

    rows = lines.mapInArrow(scan, "file long, start long, after_closed boolean, after_open boolean, ended boolean, head binary").collect()
    return {(r.file, r.start): (r.after_closed, r.after_open, r.ended, r.head) for r in rows}


def read_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """Every record after the header of the files, as ``record``, in the text that the file has. Blank lines are left out."""
    lines = spark.read.text(files, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    ends = _block_ends(lines, SHORT)
    order = sorted(ends)
    starts_open, is_open = {}, False
    for block, before in zip(order, [None, *order]):
        is_open = is_open and before is not None and before[0] == block[0]
        starts_open[block] = is_open
        is_open = ends[block][is_open]
    # The few records that reach far into the next block.
    if far := [block for block in order if starts_open[block] and ends[block][3] is None]:
        ends |= _block_ends(lines.filter(F.struct("file", "start").isin([F.struct(F.lit(f).cast("long"), F.lit(s).cast("long")) for f, s in far])), None)
    #: What follows in later blocks on the record that is open after a block.
    rest: dict[Block, bytes] = {}
    for block, after in reversed(list(zip(order, order[1:]))):
        if starts_open[after]:
            _, _, ended, head = ends[after]
            rest[block] = b"\n" + head + (b"" if ended else rest.get(after, b""))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in _blocks(batches):
            # The first record is the header, or belongs to the block before.
            inside, skip = starts_open[block], starts_open[block] or block[1] == 0
            left = pa.array([], pa.binary())
            for part in parts:
                left = pa.concat_arrays([left, part])
                closed = np.flatnonzero(~open_after(left, inside)) + 1
                if len(closed):
                    records = _joined(left, closed)
                    records = records.filter(pc.greater(pc.binary_length(records), 0))
                    yield pa.RecordBatch.from_arrays([records[int(skip):]], ["record"])
                    left, inside, skip = left[closed[-1]:], False, skip and not len(records)
            if len(left) and not skip:
                yield pa.RecordBatch.from_arrays([pa.array([b"\n".join(left.to_pylist()) + rest.get(block, b"")], pa.binary())], ["record"])

    return lines.mapInArrow(cut, "record binary").select(F.col("record").cast("string"))
