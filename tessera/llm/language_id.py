"""Language of documents, as mixtures of the languages of labelled ones.

Four-byte n-grams are counted per language over all labelled documents. A
document's n-grams are then drawn from a mixture of languages, whose
proportions expectation-maximisation estimates. Of the one, two or three
strongest languages, the set with the best likelihood less a penalty for each
language is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, text_chunks

GRAM_BITS = 16
STEPS = 6
MAX_LANGUAGES = 3
UNKNOWN = "und"

#: Letters and the bytes of non-ASCII characters count; everything else is a space.
LETTERS = np.where(((LOWER >= 97) & (LOWER <= 122)) | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram number) of every n-gram; none crosses from one row to the next."""
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    four = np.ndarray(len(data) - 3, np.uint32, LETTERS[data], strides=(1,))
    inside = np.ones(len(data) + 1, bool)
    for k in (1, 2, 3):
        inside[np.maximum(offsets[1:] - k, 0)] = False
    at = np.flatnonzero(inside[: len(four)])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)))
    return row, (four[at] * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log-probability of each n-gram by language, share of the languages).

    ``docs`` has ``text`` and ``lang``; rows without either teach nothing.
    The model takes 256 KB for each language.
    """
    size, parts = 1 << GRAM_BITS, 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"]
                total = counts.setdefault(lang, np.zeros(size, np.int64))
                for _, data, offsets in text_chunks(texts):
                    total += np.bincount(grams(data, offsets)[1], minlength=size)
        for lang, total in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * parts), pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(total, parts)])],
                names=["lang", "part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_py(), np.int64) for batch in batches for x in batch["counts"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         names=["lang", "part", "counts"])

    schema = "lang string, part int, counts binary"
    rows = docs.filter("text is not null and lang is not null").select("lang", "text").mapInArrow(count, schema).groupBy(
        "lang", "part").applyInArrow(add, schema).collect()
    languages = sorted({row["lang"] for row in rows})
    counts = np.zeros((len(languages), size))
    for row in rows:
        at = row["part"] * (size // parts)
        counts[languages.index(row["lang"]), at : at + size // parts] = np.frombuffer(row["counts"], np.int64)
    smooth = counts + 0.5
    return languages, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32), counts.sum(1) / max(counts.sum(), 1)


def proportions(row: np.ndarray, gram: np.ndarray, n_rows: int, logs: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Share of each language in each row, 0 for those that are not in its set."""
    n_languages = len(logs)
    # Equal n-grams of a row count together, so a long text is at most 65,536 of them.
    key, weight = np.unique(row << GRAM_BITS | gram, return_counts=True)
    row, gram = key >> GRAM_BITS, key & ((1 << GRAM_BITS) - 1)
    some, starts = np.unique(row, return_index=True)
    mix = np.tile(share, (n_rows, 1))
    if not len(some):
        return mix
    log_p = logs[:, gram]
    p = np.exp(log_p - log_p.max(0))
    total = np.add.reduceat(weight, starts)
    size = np.diff(np.append(starts, len(row)))

    def step(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Better proportions, and the log-likelihood of the given ones."""
        part = p * np.repeat(theta, size, axis=1)
        whole = part.sum(0)
        better = np.add.reduceat(part * (weight / whole), starts, axis=1) / total
        return better, np.add.reduceat(np.log(whole) * weight, starts)

    theta = np.full((n_languages, len(some)), 1 / n_languages)
    for _ in range(STEPS):
        theta = np.maximum(step(theta)[0], 1e-12)
    rank = np.argsort(np.argsort(-theta, axis=0, kind="stable"), axis=0)
    best, chosen = np.full(len(some), -np.inf), theta
    for n in range(1, min(MAX_LANGUAGES, n_languages) + 1):
        these = np.where(rank < n, theta, 1e-12)
        these = these / these.sum(0)
        better, likelihood = step(these)
        value = likelihood - n * 2 * np.log(total + 1)
        chosen = np.where(value > best, np.where(rank < n, better, 0), chosen)
        best = np.maximum(best, value)
    mix[some] = (chosen / chosen.sum(0)).T
    return mix


def language_of(text: Column, labelled: DataFrame) -> Column:
    """``lang_pred`` and ``score`` of each text, as a struct; see ``identify_languages``."""
    languages, logs, share = learn_languages(labelled)
    model = labelled.sparkSession.sparkContext.broadcast((logs, share))

    def predict(texts: pa.Array) -> pa.Array:
        logs, share = model.value
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first, data, offsets in text_chunks(texts, (4 << 20) // max(len(languages), 4)) if languages else ():
            mix = proportions(*grams(data, offsets), len(offsets) - 1, logs, share)
            ascii_letters = np.append(0, np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122)))[offsets]
            for i, best in enumerate(mix.argmax(1)):
                if ascii_letters[i + 1] > ascii_letters[i] or any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode())):
                    names[first + i], scores[first + i] = languages[best], min(1.0, mix[i, best])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>")(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of that language.

    Learns from ``text`` and ``lang`` of ``labelled``; only ``text`` is used to
    predict. A text that is null or has no letter is ``und`` with score 0, as
    is every text when nothing is labelled. A text too short for an n-gram gets
    the most common language. Columns of those names in ``docs`` are replaced.
    """
    found = language_of(docs["text"], labelled)
    return docs.drop("lang_pred", "score").select("*", found.alias("_found")).select("*", "_found.*").drop("_found")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), docs.filter("not held_out").select("text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
