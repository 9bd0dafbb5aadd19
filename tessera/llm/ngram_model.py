"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Spark first counts the words of the training texts and numbers them, about by
falling frequency. It then counts the runs of ``order`` words, and from them
those of the lower orders, all as numbers that compress well. The counts are kept as sorted hash arrays in the
shared folder, which workers map into memory to score texts. Words are
lower-cased (A-Z); every text ends with an end token, and start marks stand
before its first one.

A run counts as often as it occurs in the highest order, and in lower ones as
often as different words precede it. Runs from a text's start have nothing
before them and count as often as they occur.

Arrays of each order from two up, in files by bucket of the context's hash:

* ``once``: runs counted once; ``often`` and ``counts``: the others.
* ``contexts``: the words before the last one, and ``followers``: for each, the
  sum of its runs' counts, and how many of them count once, twice, and more.
  ``large_contexts`` has those whose sum takes more than 8 bits. Contexts of
  several words with a sum of one are left out: they are runs of the order below.

And by bucket of the word's hash: ``words``, and ``places``: for each, its place
in the bucket when sorted by falling frequency, from 1. For the words that occur
more than once, ``uses`` has by place how often they do, and ``preceding`` how
many different words precede them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.array_store import HEAD, ArrayStore, bucket_count, buckets_of, joined, summed
from tessera.llm.short_hashes import ShortHashTables, write_hashes
from tessera.llm.words import hash_words, mix, text_chunks
from tessera.session import new_run_dir

START, END = np.uint64(0x5555555555555555), np.uint64(0x3333333333333333)
#: Runs are gathered over this many tokens before they are shuffled.
HELD_TOKENS = 3_000_000
ADDED = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
_A = np.uint64(0x9E3779B97F4A7C15)
#: Numbers in place of words: of start marks, and of words that the training texts lack.
FIRST, UNKNOWN = np.uint64(0), np.uint64(1 << 63)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token, first token of each text and the end of the last)."""
    words, rows = hash_words(data, offsets)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def runs(token: np.ndarray, starts: np.ndarray, order: int, mark: np.uint64 = START) -> np.ndarray:
    """A column for each token: the ``order - 1`` tokens before it, or start marks, then itself."""
    place = np.arange(len(token)) - np.repeat(starts[:-1], np.diff(starts))
    out = np.full((order, len(token)), mark)
    for back in range(order):
        some = np.flatnonzero(place >= back)
        out[order - 1 - back, some] = token[some - back]
    return out


def context_hashes(before: np.ndarray) -> np.ndarray:
    """The hash of each column of word numbers."""
    total = mix(before[0] + _A)
    for word in before[1:]:
        total = mix(total * _A + word)
    return total


def run_keys(grams: np.ndarray) -> np.ndarray:
    """Hashes of runs (columns), ordered by the first 20 bits of the hash of all words but the last."""
    context = context_hashes(grams[:-1])
    return (context >> HEAD << HEAD) | (mix(context ^ mix(grams[-1])) >> np.uint64(20))


@dataclass
class NgramModel:
    """Where the arrays are, and the totals of the training texts."""

    folder: str
    buckets: int
    order: int
    tokens: int
    words: int
    pairs: int
    #: By order, from 1 on; the first entry is unused.
    discounts: list[list[float]]
    #: Probability that the discounts take from all words, for words never seen.
    freed: float


def discounts(n: np.ndarray) -> list[float]:
    """What to take off counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return [0.0, 0.5, 0.75, 1.0]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(float(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), k)) for k in (1, 2, 3))]


def _squeezed(numbers: np.ndarray) -> bytes:
    """Integers with their lowest bytes first, then the next ones and so on, compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T), 1)


def _restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _packed(grams: np.ndarray, n: int, counts: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its different runs and their summed counts; the first also has the totals.

    Each word's number is written once a row, as its difference from the one
    before. Runs are places in that list: those of the last two words of the
    sorted runs as one difference from the run before, then the others.
    """
    if len(grams) == 1:
        keys, at, counts = summed(grams[0], counts)
        bucket = ((keys - np.uint64(1)) % np.uint64(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, at, counts = bucket[order], at[order], counts[order]
    else:
        keys, at, counts = summed(run_keys(grams), counts)
        bucket = buckets_of(keys, n)
    cuts = np.searchsorted(bucket, np.arange(n + 1))
    some = np.flatnonzero(np.diff(cuts))
    rows = []
    for a, b in zip(cuts[some], cuts[some + 1]):
        place, word = pd.factorize(grams[:, at[a:b]].ravel(), sort=True)
        place = place.reshape(len(grams), -1)
        pair = place[-1] if len(grams) == 1 else place[-2] * len(word) + place[-1]
        order = np.argsort(pair)
        rows.append((_squeezed(np.diff(word, prepend=FIRST)), _squeezed(np.diff(pair[order], prepend=0)), _squeezed(place[:-2, order].ravel()),
                     _squeezed(counts[a:b][order]), b"" if rows else totals.tobytes()))
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(x, pa.binary()) for x in columns)],
                                      names=["bucket", "words", "pairs", "others", "counts", "totals"])


_PACKED = "bucket int, words binary, pairs binary, others binary, counts binary, totals binary"


def _unpacked(batches: list[pa.RecordBatch], order: int) -> tuple[np.ndarray, np.ndarray]:
    """(runs, counts) of all rows."""
    grams, counts = [], []
    for batch in batches:
        for row in batch.select(["words", "pairs", "others", "counts"]).to_pylist():
            word, pair = np.cumsum(_restored(row["words"])).view(np.uint64), np.cumsum(_restored(row["pairs"]))
            last = [pair] if order == 1 else np.divmod(pair, len(word))
            grams.append(word[np.vstack([_restored(row["others"]).reshape(-1, len(pair)), *last])])
            counts.append(_restored(row["counts"]))
    return np.concatenate(grams, axis=1), np.concatenate(counts)


class WordNumbers:
    """Numbers of words in place of their hashes, and what is stored by number."""

    def __init__(self, folder: str, buckets: int):
        self.tables, self.buckets = ShortHashTables(folder, buckets), buckets

    def of(self, words: np.ndarray) -> np.ndarray:
        """The numbers of hashed words."""
        which, keys = pd.factorize(words.ravel())
        order = np.argsort(keys)
        keys = keys[order]
        place = self.tables.find(keys, "words", "places", np.uint32)[:, 0]
        number = np.where(place > 0, ((place - 1) * self.buckets + buckets_of(keys, self.buckets) + 1).astype(np.uint64), UNKNOWN)
        number[keys == START] = FIRST
        out = np.empty_like(number)
        out[order] = number
        return out[which].reshape(words.shape)

    def stored(self, numbers: np.ndarray, *names: str) -> list[np.ndarray]:
        """What the named arrays hold for each number: 1 beyond their end, 0 for unknown words."""
        which, numbers = pd.factorize(numbers)
        out = np.zeros((len(names), len(numbers)), np.int64)
        known = np.flatnonzero(numbers != UNKNOWN)
        place, bucket = np.divmod(numbers[known].astype(np.int64) - 1, self.buckets)
        order = np.argsort(bucket)
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            some = order[cuts[b] : cuts[b + 1]]
            for row, name in zip(out, names):
                array = self.tables.array(f"{name}-{b}", np.int64)
                inside = place[some] < len(array)
                row[known[some]] = 1
                row[known[some[inside]]] = array[place[some[inside]]]
        return list(out[:, which])


def _number_words(docs: DataFrame, store: ArrayStore, n: int) -> tuple[int, int]:
    """Store all words with their places and uses: (how many there are, how many tokens)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                held.append(tokens(data, offsets)[0])
                size += len(held[-1])
                if size >= HELD_TOKENS:
                    yield counted(held)
                    size = 0
        if held:
            yield counted(held)

    def counted(held: list) -> pa.RecordBatch:
        words, uses = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        cuts = np.searchsorted(buckets_of(words, n), np.arange(n + 1))
        some = np.flatnonzero(np.diff(cuts))
        parts = [slice(a, b) for a, b in zip(cuts[some], cuts[some + 1])]
        return pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array([_squeezed(np.diff(words[x], prepend=FIRST)) for x in parts], pa.binary()),
             pa.array([_squeezed(uses[x]) for x in parts], pa.binary())], names=["bucket", "words", "uses"])

    def write(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, bucket = [row for batch in batches for row in batch.to_pylist()], key[0].as_py()
        words = np.concatenate([np.cumsum(_restored(row["words"])).view(np.uint64) for row in rows])
        words, _, uses = summed(words, np.concatenate([_restored(row["uses"]) for row in rows]))
        frequent = np.argsort(-uses, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[frequent] = np.arange(1, len(words) + 1)
        write_hashes(store, f"words-{bucket}", words, place, f"places-{bucket}")
        store.write(f"uses-{bucket}", uses[frequent][: (uses > 1).sum()])
        yield pa.RecordBatch.from_arrays([pa.array([len(words)]), pa.array([uses.sum()])], names=["words", "tokens"])

    found = docs.select("text").mapInArrow(count, "bucket int, words binary, uses binary").groupBy("bucket").applyInArrow(write, "words long, tokens long")
    return tuple(found.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first())


def _numbers_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, folder: str | None = None, order: int = 3) -> NgramModel:
    """Count the runs of up to ``order`` words (at least 2) of all ``docs`` and store the model.

    ``docs`` has ``text``; null is an empty text.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    folder, n = folder or new_run_dir(spark, "ngram-model"), bucket_count(docs)
    store = ArrayStore(folder)
    n_words, n_tokens = _number_words(docs, store, n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, numbers = [], 0, WordNumbers(folder, n)
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                token, starts = tokens(data, offsets)
                held.append(runs(numbers.of(token), starts, order, FIRST))
                size += held[-1].shape[1]
                if size >= HELD_TOKENS:
                    yield counted(held)
                    size = 0
        if held:
            yield counted(held)

    def counted(held: list) -> pa.RecordBatch:
        grams = np.concatenate(held, axis=1)
        held.clear()
        return _packed(grams, n, np.ones(grams.shape[1], np.int64), np.zeros(0, np.int64))

    def merge_runs(size: int):
        def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches, bucket = list(batches), key[0].as_py()
            grams, counts = _unpacked(batches, size)
            keys, at, counts = summed(run_keys(grams), counts)
            grams = grams[:, at]
            # With several start marks, a run is one of a lower order.
            whole = grams[1] != FIRST
            kept = counts[whole]
            write_hashes(store, f"once{size}-{bucket}", keys[whole][kept == 1])
            write_hashes(store, f"often{size}-{bucket}", keys[whole][kept > 1], kept[kept > 1].astype(np.uint32), f"counts{size}-{bucket}")
            kinds = [(kept == k).astype(np.int64) for k in (1, 2)] + [(kept > 2).astype(np.int64)]
            contexts, _, *sums = summed(context_hashes(grams[:-1, whole]), kept, *kinds)
            followers = np.stack(sums, 1)
            large = followers[:, 0] >= 1 << 8
            small = ~large & (followers[:, 0] > (size > 2))
            for name, some, dtype in (("", small, np.uint8), ("large_", large, np.int64)):
                write_hashes(store, f"{name}contexts{size}-{bucket}", contexts[some], followers[some].astype(dtype), f"{name}followers{size}-{bucket}")
            totals = joined(batches, "totals", np.int64).reshape(-1, order + 1, 4).sum(0)
            totals[size] = _numbers_of_counts(kept)
            yield _packed(grams[1:], n, np.where(whole, 1, counts), totals)
        return merge

    def merge_words(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, bucket = list(batches), key[0].as_py()
        grams, counts = _unpacked(batches, 1)
        words, _, preceding = summed(grams[0], counts)
        place = (words - np.uint64(1)) // np.uint64(n)
        often = len(store.read(f"uses-{bucket}", np.int64))
        store.write(f"preceding-{bucket}", preceding[np.argsort(place)][:often])
        totals = joined(batches, "totals", np.int64).reshape(-1, order + 1, 4).sum(0)
        totals[0, 0] = preceding.sum()
        totals[1] = _numbers_of_counts(preceding)
        yield pa.RecordBatch.from_arrays([pa.array([totals.ravel()], pa.list_(pa.int64()))], names=["totals"])

    parts = docs.select("text").mapInArrow(count, _PACKED)
    for size in range(order, 1, -1):
        parts = parts.groupBy("bucket").applyInArrow(merge_runs(size), _PACKED)
    parts = parts.groupBy("bucket").applyInArrow(merge_words, "totals array<bigint>").collect()
    total = np.sum([part["totals"] for part in parts] or [[0] * 4 * (order + 1)], axis=0).reshape(-1, 4)
    n_pairs = int(total[0, 0])
    off = [discounts(x) for x in total]
    once, twice = total[1, :2]
    freed = (off[1][1] * once + off[1][2] * twice + off[1][3] * (n_words - once - twice)) / n_pairs if n_pairs else 1.0
    return NgramModel(folder, n, order, n_tokens, n_words, n_pairs, off, float(freed))


class Scorer:
    """Log-probabilities under a stored model."""

    def __init__(self, model: NgramModel):
        self.model, self.numbers = model, WordNumbers(model.folder, model.buckets)

    def _find(self, keys: np.ndarray, *tables: tuple) -> np.ndarray:
        """The sum of what the tables, as for ``ShortHashTables.find``, hold for each key."""
        which, keys = pd.factorize(keys)
        order = np.argsort(keys)
        found = sum(self.numbers.tables.find(keys[order], *table) for table in tables)
        return found[np.argsort(order)][which]

    def _counts(self, grams: np.ndarray) -> np.ndarray:
        k = len(grams)
        return self._find(run_keys(grams), (f"often{k}", f"counts{k}", np.uint32, 1), (f"once{k}", None, None, 1))[:, 0]

    def _followers(self, before: np.ndarray) -> np.ndarray:
        k = len(before) + 1
        found = self._find(context_hashes(before), (f"contexts{k}", f"followers{k}", np.uint8, 4), (f"large_contexts{k}", f"large_followers{k}", np.int64, 4))
        if k > 2:
            rest = np.flatnonzero(found[:, 0] == 0)
            found[rest[self._counts(before[:, rest]) > 0]] = 1, 1, 0, 0
        return found

    def score(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability of each token after those before, how often each token was seen in training).

        ``before`` has a row for each place before the token, the nearest
        last; one place may be given as a plain array.
        """
        m = self.model
        grams = self.numbers.of(np.vstack([before, token])[-m.order :])
        preceding, uses = self.numbers.stored(grams[-1], "preceding", "uses")
        off = np.array(m.discounts[1])
        p = (preceding - off[np.minimum(preceding, 3)]) / max(m.pairs, 1) + m.freed / (m.words + 1)
        for k in range(2, len(grams) + 1):
            counts, seen = self._counts(grams[-k:]), self._followers(grams[-k:-1])
            off = np.array(m.discounts[k])
            total = np.maximum(seen[:, 0], 1)
            freed = np.where(seen[:, 0] > 0, seen[:, 1:] @ off[1:] / total, 1.0)
            p = (counts - off[np.minimum(counts, 3)]) / total + freed * p
        return np.log10(p), uses


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, and what else is wanted) scored as whole texts.

    Adds ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``base_score`` (add-one unigram) and ``score``, both log10 probabilities.
    A null text is scored as an empty one. The text itself is left out, and
    columns of the added names are replaced.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            parts = []
            for _, data, offsets in text_chunks(batch["text"]):
                token, starts = tokens(data, offsets)
                log_p, uses = scorer.score(runs(token, starts, model.order)[:-1], token)
                base = np.log10((uses + 1) / (model.tokens + model.words + 1))
                parts.append([np.diff(starts), *(np.add.reduceat(x, starts[:-1]) for x in ((uses > 0).astype(np.int64), base, log_p))])
            added = [pa.array(np.concatenate(x)) for x in zip(*parts)]
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *added], names=[*rest, *ADDED])

    docs = docs.drop(*ADDED)
    schema = StructType([f for f in docs.schema.fields if f.name != "text"])
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, chosen by their id, that the model does not see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under the n-gram model and a unigram baseline."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = train(docs.filter("not held_out"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
