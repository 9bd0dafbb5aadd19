"""Encode documents to token ids and keep them in grammar-compressed files.

Documents are sorted by ``doc_id`` over range partitions, encoded, and cut
into blocks of about ``BLOCK_TOKENS`` ids. Each block is compressed by Re-Pair:
frequent pairs of neighbouring symbols become nonterminals, over and over.
A block is one row of a Parquet table, so files are written atomically by
Spark's committer, wherever the folder is:

* ``shard``, ``block``: position in the order of documents.
* ``doc_ids``: the documents, and ``doc_symbols``: where each one's symbols start.
* ``alphabet``: the token id of each terminal (little-endian uint32).
* ``rules``: the two symbols of each nonterminal (uint32 pairs). Symbols from
  ``len(alphabet)`` on are nonterminals.
* ``lengths``: how many ids each symbol stands for (uint32).
* ``symbols``: the compressed block (uint16 if all symbols fit, else uint32).

``lengths`` lets a reader find and decode any range of ids without decoding
what comes before it (``read_range``).
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, hash_slices, text_chunks, word_bounds
from tessera.session import new_run_dir

BLOCK_TOKENS = 1 << 20
CHUNK_BYTES = 4 << 20
#: A pair becomes a rule if it occurs this often in its block; a rule takes the space of about six symbols.
MIN_PAIRS = 12
PASSES = 4
CACHED_WORDS = 1_000_000
_MARK = np.isin(np.arange(256), list(b".,;:!?"))

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<bigint>, doc_symbols binary, alphabet binary, rules binary, "
                "lengths binary, symbols binary, n_tokens bigint")


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that lower-case, drop white space, cut between letters and
    punctuation, and mark the last token of each word, encoding such pieces one
    by one gives the ids of the whole text. What is known is kept in arrays:
    sorted hashes of pieces, and where each one's ids start and how many it has.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # A task has one core; more threads would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one more entry than texts)."""
        data = LOWER[data]
        begin, end = _without_marks(data, *word_bounds(data, offsets))
        which, distinct = pd.factorize(hash_slices(data, begin, end))
        if len(self.keys) > CACHED_WORDS:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.keys, distinct, "right") == np.searchsorted(self.keys, distinct))
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            text = data.tobytes()
            self._learn(distinct[new], [text[a:b].decode() for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())])
        at = np.searchsorted(self.keys, distinct)
        size, start = self.size[at][which], self.start[at][which]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(begin, offsets)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        # Words of letters only are encoded many at a time, and cut where a word ends.
        plain = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        letters, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        together = self._encode([" ".join(pieces[i] for i in letters[k : k + 64]) for k in range(0, len(letters), 64)])
        ids = np.concatenate([np.zeros(0, np.uint32), *together])
        cuts = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        if len(cuts) != len(letters) + 1:  # the tokenizer knows other letters than Python
            ids, cuts, others = ids[:0], cuts[:1], np.concatenate([letters, others])
            letters = letters[:0]
        alone = self._encode([pieces[i] for i in others])
        size = np.concatenate([np.diff(cuts), np.fromiter(map(len, alone), np.int64, len(alone))])
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids, *alone])
        keys = np.concatenate([self.keys, keys[letters], keys[others]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.start, self.size = keys[order], np.append(self.start, start)[order], np.append(self.size, size)[order]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _without_marks(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of words, with a mark after a final letter as a piece of its own."""
    last, before = data[end - 1], data[np.maximum(end - 2, 0)]
    marked = np.flatnonzero(_MARK[last] & (before >= 97) & (before <= 122) & (end - begin > 1))
    cut = end[marked] - 1
    return np.insert(begin, marked + 1, cut), np.insert(end, marked, cut)


@functools.cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one block: (symbols, alphabet, rules, which symbols end a document).

    Every pass replaces all frequent pairs at once. Where pairs overlap, the
    more frequent one is taken. The last id of a document is negative and is
    never part of a pair, so no rule crosses documents.
    """
    ends = ids < 0
    ids = np.where(ends, ~ids, ids)
    alphabet = np.flatnonzero(np.bincount(ids))
    number = np.zeros(alphabet[-1] + 1, np.uint32)
    number[alphabet] = np.arange(len(alphabet))
    symbols = number[ids]
    rules = [np.zeros((0, 2), np.uint32)]
    size = len(alphabet)
    for _ in range(PASSES):
        keys = symbols[:-1].astype(np.uint64) * np.uint64(size) + symbols[1:]
        # Counts by hash suffice to choose among overlapping pairs.
        slot = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 20)
        count = np.bincount(slot.astype(np.int64), minlength=1 << 20).astype(np.int32)[slot.astype(np.int64)]
        count[ends[:-1] | ends[1:]] = 0
        around = np.concatenate([[0], count, [0]])
        at = np.flatnonzero((count >= MIN_PAIRS) & (count > around[:-2]) & (count >= around[2:]))
        keys = keys[at]
        pairs, used = np.unique(keys, return_counts=True)
        pairs = pairs[used >= MIN_PAIRS]
        if not len(pairs):
            break
        rule = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        hit = pairs[rule] == keys
        at = at[hit]
        symbols[at] = size + rule[hit]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        rules.append(np.stack([pairs // np.uint64(size), pairs % np.uint64(size)], 1).astype(np.uint32))
        size += len(pairs)
    return symbols, alphabet.astype(np.uint32), np.concatenate(rules), ends


def symbol_lengths(n_terminals: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for; rules only use symbols before them."""
    lengths = np.ones(n_terminals + len(rules), np.uint32)
    done = n_terminals
    while done < len(lengths):
        pairs = rules[done - n_terminals :]
        ready = (pairs < done).all(1)
        until = len(ready) if ready.all() else int(np.argmin(ready))
        lengths[done : done + until] = lengths[pairs[:until]].sum(1)
        done += until
    return lengths


def expand(symbols: np.ndarray, alphabet: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.int64)
    while len(inner := np.flatnonzero(symbols >= len(alphabet))):
        width = np.ones(len(symbols), np.int64)
        width[inner] = 2
        at = np.cumsum(width) - width
        pairs = rules[symbols[inner] - len(alphabet)]
        symbols = np.repeat(symbols, width)
        symbols[at[inner]], symbols[at[inner] + 1] = pairs[:, 0], pairs[:, 1]
    return alphabet[symbols]


def read_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, decoding only the symbols that hold them."""
    symbols, alphabet, rules, lengths = _arrays(block)
    ends = np.cumsum(lengths[symbols].astype(np.int64))
    first = int(np.searchsorted(ends, start, "right"))
    last = int(np.searchsorted(ends, stop, "left")) + 1
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], alphabet, rules)[start - before : stop - before]


def _arrays(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    alphabet, lengths = np.frombuffer(block["alphabet"], "<u4"), np.frombuffer(block["lengths"], "<u4")
    symbols = np.frombuffer(block["symbols"], "<u2" if len(lengths) <= 1 << 16 else "<u4")
    return symbols, alphabet, np.frombuffer(block["rules"], "<u4").reshape(-1, 2), lengths


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the blocks below ``path``.

    Null and empty texts become the end id alone. Repeated ids are kept side
    by side; null ids come first. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for row, data, offsets in text_chunks(batch["text"], CHUNK_BYTES):
                ids, starts = encoder.encode(data, offsets)
                ids = np.insert(ids.astype(np.int64), starts[1:], ~end_id)
                doc_ids += names[row : row + len(offsets) - 1]
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield _block(shard, number, doc_ids, parts)
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if doc_ids:
            yield _block(shard, number, doc_ids, parts)

    spark = docs.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, BLOCK_SCHEMA).write.parquet(path)


def _block(shard: int, number: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    symbols, alphabet, rules, ends = compress(ids)
    lengths = symbol_lengths(len(alphabet), rules)
    starts = np.append(0, np.flatnonzero(ends)[:-1] + 1).astype("<u4")
    stored = symbols.astype("<u2" if len(lengths) <= 1 << 16 else "<u4")
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64()))]
        + [pa.array([x.tobytes()], pa.binary()) for x in (starts, alphabet, rules, lengths, stored)]
        + [pa.array([len(ids)], pa.int64())],
        names=["shard", "block", "doc_ids", "doc_symbols", "alphabet", "rules", "lengths", "symbols", "n_tokens"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files to a row for each document: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens``, ``ids`` (little-endian uint32)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                symbols, alphabet, rules, lengths = _arrays(block)
                ids = expand(symbols, alphabet, rules)
                ends = np.cumsum(lengths[symbols].astype(np.int64))
                starts = np.frombuffer(block["doc_symbols"], "<u4")
                cuts = np.append(np.where(starts > 0, ends[starts.astype(np.int64) - 1], 0), len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(cuts[:-1] + block["before"]), pa.array(np.diff(cuts)),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = blocks.select("shard", "block", (F.sum("n_tokens").over(Window.orderBy("shard", "block")) - F.col("n_tokens")).alias("before"))
    return blocks.join(before, ["shard", "block"]).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_digests(documents: DataFrame) -> DataFrame:
    """Decoded documents with the unsigned CRC-32 of their ids in place of the ids."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_table(docs: DataFrame, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files with the 49k word tokenizer and read them back."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = path or new_run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_json)
    return token_digests(read_documents(spark, path))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, and report each one's place and checksum as read back."""
    return encode_table(spark.read.parquet(f"{tables_dir}/documents.parquet"))
