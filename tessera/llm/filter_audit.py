"""How text filters overlap, whatever the order in which they are applied.

Every text is read once, as UTF-8 bytes, by a finite-state transducer: a table
gives the state after each byte and what the byte adds to the counts. The words
that it finds go into a hash table that compares them byte by byte, so that a
hash shared by different words does no harm. From then on only counts travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import SPACE, hash_slices, mix, text_chunks

#: A text fails a filter if its condition holds.
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
}
#: The filter for texts that an earlier document has already.
COPY = "E"

WORD, CAPITAL, SYMBOL, CHAR = 1, 2, 4, 8


def _emissions() -> np.ndarray:
    """What a byte adds, by the state before it (0 between words, 1 in a word) and its value."""
    byte = np.arange(256)
    always = (CAPITAL * ((byte >= 65) & (byte <= 90)) + SYMBOL * np.isin(byte, list(b"#$%&*|")) + CHAR * ((byte & 0xC0) != 0x80))
    return np.stack([always + WORD * ~SPACE, always]).astype(np.uint8)


STATE = (~SPACE).astype(np.uint8)
EMITS = _emissions().ravel()


def transduce(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """(counts of each row, first byte of every word, end of every word).

    The state that a byte leads to depends on that byte alone, so the states of
    a whole chunk come from one look into the table. Each row starts between words.
    """
    state = np.append(STATE[data], np.uint8(0))
    before = np.roll(state, 1)
    before[offsets] = 0
    emitted = EMITS[(before[:-1].astype(np.uint16) << 8) | data]
    counts = {name: np.diff(np.append(0, np.cumsum((emitted & flag) != 0, dtype=np.int64))[offsets])
              for name, flag in (("n_words", WORD), ("n_capitals", CAPITAL), ("n_symbols", SYMBOL), ("n_chars", CHAR))}
    cut = np.zeros(len(state), bool)
    cut[offsets] = True
    ends = np.flatnonzero(np.append(False, state[:-1] == 1) & ((state == 0) | cut))
    return counts, np.flatnonzero(emitted & WORD), ends


def first_of_equal(data: np.ndarray, begin: np.ndarray, end: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether each word is the one that stands for its equals in its row.

    An open-addressing hash table for all words at once. A word that meets
    another one in its slot compares row and bytes, and tries the next slot if
    they differ. Equal words take the same path, so they end with one holder.
    """
    slots = 1 << max(4, int(2 * len(begin)).bit_length())
    slot = (mix(hash_slices(data, begin, end) + row.astype(np.uint64)) & np.uint64(slots - 1)).astype(np.int64)
    eight = np.ndarray(len(data) + 1, np.uint64, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    table = np.full(slots, -1, np.int64)
    stands = np.zeros(len(begin), bool)
    words = np.arange(len(begin))
    while len(words):
        free = words[table[slot[words]] < 0]
        table[slot[free]] = free
        holder = table[slot[words]]
        stands[words[holder == words]] = True
        words = words[~_equal(eight, begin, end, row, words, holder)]
        slot[words] = (slot[words] + 1) & (slots - 1)
    return stands


def _equal(eight: np.ndarray, begin: np.ndarray, end: np.ndarray, row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` are of one row and have the same bytes; ``eight`` has the next eight from each place."""
    size = end[a] - begin[a]
    equal = (row[a] == row[b]) & (size == end[b] - begin[b])
    at, done = np.flatnonzero(equal & (a != b)), 0
    while len(at):
        unused = np.uint64(8) * np.maximum(8 - (size[at] - done), 0).astype(np.uint64)
        same = ((eight[begin[a[at]] + done] ^ eight[begin[b[at]] + done]) << unused) == 0
        equal[at[~same]] = False
        done += 8
        at = at[same & (size[at] > done)]
    return equal


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``n_words``, ``n_distinct``, ``n_capitals``, ``n_symbols``, ``n_chars`` and ``text_hash``.

    Words are runs of characters other than white space, and keep their case.
    A null text is empty. ``text_hash`` has 128 bits. Other columns stay.
    """
    names = ["n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars"]
    others = [c for c in docs.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, hashes = [], []
            for _, data, offsets in text_chunks(batch["_text"]):
                counts, begin, end = transduce(data, offsets)
                row = np.searchsorted(offsets, begin, "right") - 1
                first = row[first_of_equal(data, begin, end, row)]
                counts["n_distinct"] = np.bincount(first, minlength=len(offsets) - 1)
                parts.append([counts[name] for name in names])
                hashes += [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            columns = np.concatenate(parts, 1) if parts else np.zeros((len(names), 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(c, pa.int64()) for c in columns), pa.array(hashes, pa.binary())],
                names=[*batch.schema.names[1:], *names, "text_hash"])

    rows = docs.select(F.col(text).cast("string").alias("_text"), *others)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(count, ", ".join(filter(None, [kept, *(f"{n} bigint" for n in names), "text_hash binary"])))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: ``part, fails, n, n_good, n_toxic``.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id, quality,
    toxic``; other columns are left out. ``part`` is the source, an empty string
    for none. ``fails`` lists the letters of the failed filters. Of equal texts
    the one with the smallest id is the original and the others are copies; ids
    that are missing come last, and of repeated ids one row is the original. A
    document counts as good or toxic if any of its labels says so.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    counted = text_counts(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")))
    fails = F.concat(*[F.when(F.expr(condition), name).otherwise("") for name, condition in CONDITIONS.items()])
    rows = counted.select("doc_id", "part", "text_hash", fails.alias("fails")).join(marks, F.col("doc_id") == F.col("labelled"), "left")
    # Equal texts fail the same filters but the last, so only counts of them need to meet.
    kinds = ["text_hash", "fails", "part", "good", "toxic"]
    texts = rows.groupBy(*kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    original = (F.row_number().over(Window.partitionBy("text_hash").orderBy(F.col("first_id").asc_nulls_last(), "part", "good", "toxic")) == 1).cast("long")
    both = F.array(F.struct("fails", F.col("originals").alias("n")),
                   F.struct(F.concat("fails", F.lit(COPY)).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))
    return (texts.withColumn("originals", original).select("part", "good", "toxic", F.inline(both)).filter("n > 0").groupBy("part", "fails")
            .agg(*[F.sum(F.when(of, F.col("n")).otherwise(0)).alias(name) for name, of in (("n", F.lit(True)), ("n_good", F.col("good")), ("n_toxic", F.col("toxic")))]))


def audit_orders(failed: DataFrame, filters: str = "".join(CONDITIONS) + COPY) -> DataFrame:
    """What each filter removes from each part at each step of every order of ``filters``.

    Takes the result of ``failed_filters``, which has one row for each part and
    set of filters, so the work does not grow with the documents. Returns
    ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``; a part without documents has no rows.
    """
    orders = ["".join(p) for p in permutations(filters)]
    steps = (failed.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(filters))]))))
    own = F.expr("instr(fails, substr(filter_order, step, 1)) > 0")
    before = F.expr("translate(fails, substr(filter_order, 1, step - 1), '') != fails")
    # A document is removed by each of its filters equally often: whenever that one comes first.
    share = F.lit(len(orders)) / F.greatest(F.length("fails"), F.lit(1))
    columns = {
        "kept": (~own & ~before, "n"), "removed": (own & ~before, "n"), "redundant": (own & before, "n"),
        "unique_fails": (own & (F.length("fails") == 1), "n"), "good_lost": (own & ~before, "n_good"), "toxic_lost": (own & ~before, "n_toxic"),
    }
    return steps.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.when(where, F.col(n)).otherwise(0)).alias(name) for name, (where, n) in columns.items()],
        F.sum(F.when(own, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality filters over all documents in every order, by source."""
    tables = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")]
    return audit_orders(failed_filters(*tables))
