"""Find documents that hold benchmark items, also with other numbers or names.

Texts become templates: numbers, names and units are replaced by a mark of
their type. Windows of ``WINDOW`` template tokens are hashed and joined with
those of the benchmark. A bit map of the benchmark's windows lets documents
emit only windows that can match. Where an item puts one value in several
places, a document must do so too, with its own value.

A capital at the start of a sentence may or may not be a name's. Each text
therefore has two forms, with such words as they are and as names, and
windows of either form match. An item that has too few other words for one
of them, such as a short sum, is also looked for as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hash_slices, lower_latin, mix, text_chunks, word_bounds
from tessera.session import new_run_dir, write_and_reload

WINDOW = 8
#: An item counts as found from so many windows of a form on, or all it has: 13 tokens of its text.
MIN_WINDOWS = 6
#: Windows need so many tokens that are not marks.
MIN_LITERALS = 4
#: 2 MB; tells a million benchmark windows apart. More windows only mean more rows to join.
BITMAP_BITS = 24

UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
         "mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
         "gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
         "usd eur gbp dollar dollars cent cents euro euros percent mph kmh").split()

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER_CASE = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but letters and digits separates tokens.
_TOKEN_BYTES = np.where(_DIGIT | _UPPER | _LOWER_CASE, _BYTES, 32).astype(np.uint8)
_ENDS_SENTENCE = np.isin(_BYTES, list(b".!?:;|\"\n"))
#: Number of the form of a text that keeps its values.
AS_IT_STANDS = 2
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _hash_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    return hash_slices(data, end - [len(w) for w in words], end)


_UNIT_HASHES = _hash_of(UNITS)


def templates(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, template token, hash of what stands there) of every token, in each form of the texts.

    Digits are a number, capitalised words a name, and unit words after a
    number a unit. In the first form, words that open a sentence are no names.
    Neighbouring marks of a type are one. The last form (``AS_IT_STANDS``) has no marks.
    """
    begin, end = word_bounds(_TOKEN_BYTES[data], offsets)
    row = np.searchsorted(offsets, begin, "right") - 1
    value = hash_slices(lower_latin(data), begin, end)
    if not len(begin):
        return [(row, value, value)] * 3
    number = _DIGIT[data[begin]] & _DIGIT[data[end - 1]]
    first = np.diff(row, prepend=-1) != 0
    # A sentence ends if such a mark stands between a word and the one before it.
    ended = np.append(0, np.cumsum(_ENDS_SENTENCE[data]))
    opens = first | (ended[begin] > ended[np.append(0, end[:-1])])
    second = data[np.minimum(begin + 1, end - 1)]
    name = _UPPER[data[begin]] & _LOWER_CASE[second]
    unit = np.isin(value, _UNIT_HASHES) & np.append(False, number[:-1]) & ~first
    forms = []
    for named in (name & ~opens, name):
        token = np.where(number, NUMBER, np.where(named, NAME, np.where(unit, UNIT, value)))
        kept = first | (token > UNIT) | (np.append(token[:1] + np.uint64(1), token[:-1]) != token)
        forms.append((row[kept], token[kept], value[kept]))
    return [*forms, (row, value, value)]


def windows(row: np.ndarray, token: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of all windows of ``size`` tokens inside one row."""
    n = len(token) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key, marks = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for i in range(size):
        key = key * np.uint64(0x9E3779B97F4A7C15) + token[i : n + i]
        marks += token[i : n + i] <= UNIT
    at = np.flatnonzero((row[:n] == row[size - 1 :]) & (size - marks >= min(MIN_LITERALS, size)))
    return at, mix(key[at] + np.uint64(size))


def _emit(ids: pa.Array, row: np.ndarray, token: np.ndarray, value: np.ndarray, at: np.ndarray, key: np.ndarray, size: int) -> list[pa.Array]:
    """id, place in the row, hash, and the values under the marks of each window."""
    place = at - np.searchsorted(row, row[at])
    slots = [value[i : i + size][token[i : i + size] <= UNIT].view(np.int64) for i in at]
    return [ids.take(pa.array(row[at])), pa.array(place), pa.array(key.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all items (``item_id``, ``text``) in each form; a form shorter than a window is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                lacking = np.zeros(len(offsets) - 1, bool)
                for form, (row, token, value) in enumerate(templates(data, offsets)):
                    length = np.bincount(row, minlength=len(offsets) - 1)
                    found = np.zeros(len(length), bool)
                    for size in np.unique(np.minimum(length[length > 0], WINDOW)):
                        at, key = windows(row, token, int(size))
                        fits = (np.minimum(length[row[at]], WINDOW) == size) & (lacking[row[at]] | (form != AS_IT_STANDS))
                        at, key = at[fits], key[fits]
                        found[row[at]] = True
                        count = np.bincount(row[at], minlength=len(length))[row[at]]
                        yield pa.RecordBatch.from_arrays(
                            [*_emit(batch["item_id"].slice(first), row, token, value, at, key, int(size)),
                             *(pa.array(x) for x in (np.full(len(at), form), np.full(len(at), size), count))],
                            names=["item_id", "item_place", "key", "item_slots", "item_form", "size", "n_windows"])
                    lacking |= ~found

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id bigint, item_place bigint, key bigint, item_slots array<bigint>, item_form bigint, size bigint, n_windows bigint")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items found in each document: ``doc_id``, ``item_id``, ``matched`` windows of its ``n_windows``.

    Both are those of the item's form of which most was found.
    ``docs`` has ``doc_id`` and ``text``. Null and empty texts hold nothing, on
    either side. Repeated rows give the same findings once. Clean documents
    have no row.
    """
    spark = docs.sparkSession
    items = write_and_reload(benchmark_windows(benchmark), new_run_dir(spark, "benchmark-windows"))
    table = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    places = items.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).alias("place"))
    bytes_ = places.groupBy(F.shiftright("place", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, int(place & 7))")).alias("bits"))
    for part in bytes_.toArrow().to_batches():
        table[part["byte"].to_numpy()] = part["bits"].to_numpy()
    as_is = F.col("item_form") == AS_IT_STANDS
    sizes = {kind: [row["size"] for row in items.filter(as_is == kind).select("size").distinct().collect()] for kind in (False, True)}
    known = spark.sparkContext.broadcast(table)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                for form, (row, token, value) in enumerate(templates(data, offsets)):
                    for size in sizes[form == AS_IT_STANDS]:
                        at, key = windows(row, token, size)
                        place = key >> np.uint64(64 - BITMAP_BITS)
                        hit = (known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        rows = _emit(batch["doc_id"].slice(first), row, token, value, at[hit], key[hit], size)
                        yield pa.RecordBatch.from_arrays([*rows, pa.array(np.full(len(rows[0]), form))], names=["doc_id", "place", "key", "slots", "form"])

    suspects = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, "doc_id bigint, place bigint, key bigint, slots array<bigint>, form bigint")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    return (
        suspects.join(items, "key")
        # One occurrence of an item keeps the distance between its places and the document's.
        .groupBy("doc_id", "item_id", "item_form", "n_windows", "form", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), pairs.alias("pairs"))
        .filter(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots"))))
        .groupBy("doc_id", "item_id", "item_form", "n_windows").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("matched"))
        .filter(F.col("matched") >= F.least(F.col("n_windows"), F.lit(MIN_WINDOWS)))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("matched", "n_windows")).alias("best"))
        .select("doc_id", "item_id", "best.matched", "best.n_windows")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_benchmark_items(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
