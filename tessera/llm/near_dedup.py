"""Group near-duplicate documents with an LSH forest over MinHash signatures.

A document is its set of word shingles. Documents with equal sets are one from
the start. ``TREES`` sorted orders of the signatures bring similar sets
together: documents that agree on the first ``DEPTH`` values of an order form
a region, in which those with the longest common prefix are neighbours. In
small regions all documents are candidates of each other. In crowded ones,
each is a candidate of its neighbours and of the region's most central
documents; a further pass compares in full what is still in different groups. Candidates are linked
if their full sets are similar enough, and links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.array_store import ArrayStore, HashTables, blob_rows, bucket_count, buckets_of, joined, store_by_id
from tessera.llm.components import connected_components
from tessera.llm.words import hash_words, mix, text_chunks
from tessera.session import new_run_dir, write_and_reload

TREES, DEPTH = 20, 4
VALUES = TREES * DEPTH
#: Up to this many documents of a region are compared each with each.
SMALL_REGION = 8
#: Central documents that all of a crowded region are compared with.
CENTRES = 4
#: How far an estimate may lie below the threshold: five standard deviations.
MARGIN = 5
_FACTORS = np.random.default_rng(7).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
_A = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's shingles of ``size`` words.

    A text with fewer words has all of them as its only shingle; one without
    words has none.
    """
    words, rows = hash_words(data, offsets)
    total = words.copy()
    for i in range(1, size):
        total[:-i or None] = mix(total[: len(words) - i] * _A + words[i:]) if len(words) > i else total[:-i or None]
    sets = []
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= size:
            sets.append(np.unique(total[a : b - size + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * _A + word)
            sets.append(whole)
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of ``VALUES`` hash functions."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS).min(0))
    return mix(least)


def tree_keys(values: np.ndarray) -> np.ndarray:
    """The region of each document (row) in each tree (column)."""
    parts = values.reshape(len(values), TREES, DEPTH)
    key = np.arange(TREES, dtype=np.uint64)[None, :] * _A
    for i in range(DEPTH):
        key = mix(key * _A + parts[:, :, i])
    return key


def region_candidates(values: np.ndarray, tree: int, least_equal: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one region that may be similar; ``values`` has a byte of each signature value."""
    n = len(values)
    if n <= SMALL_REGION:
        a, b = np.triu_indices(n, 1)
    else:
        order = np.lexsort(np.roll(values, -tree * DEPTH, axis=1).T[::-1])
        usual = np.array([np.bincount(column, minlength=256).argmax() for column in values.T])
        centres = np.argsort(-(values == usual).sum(1), kind="stable")[:CENTRES]
        a = np.concatenate([order[:-1], np.repeat(centres, n)])
        b = np.concatenate([order[1:], np.tile(np.arange(n), CENTRES)])
    close = (a != b) & ((values[a] == values[b]).sum(1) >= least_equal)
    return a[close], b[close]


def rows_apart(values: np.ndarray, keys: np.ndarray, tree: int, group: np.ndarray, least_equal: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row outside the largest group of a region, with the rows of other groups that may be similar.

    ``keys`` has each row's region in every tree; rows that already met in
    the region of an earlier tree are left to it.
    """
    _, group, size = np.unique(group, return_inverse=True, return_counts=True)
    if len(size) == 1:
        return
    outside = group != size.argmax()
    for row in np.flatnonzero(outside):
        count = (values == values[row]).sum(1)
        close = np.flatnonzero((count >= least_equal) & (group != group[row]) & (~outside | (np.arange(len(values)) > row)))
        met = (keys[close, :tree] == keys[row, :tree]).any(1)
        close = close[~met]
        yield row, close[np.argsort(-count[close], kind="stable")]


class _Groups:
    """Union of the pairs a task has linked, so that it passes on one link per document."""

    def __init__(self):
        self.of: dict[int, int] = {}

    def find(self, x: int) -> int:
        while (up := self.of.setdefault(x, x)) != x:
            self.of[x] = self.of[up]
            x = up
        return x

    def link(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.of[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        """Each document that is not the smallest of its group, with that one."""
        rows = [(x, top) for x in list(self.of) if (top := self.find(x)) != x]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if the intersection of their shingle sets has at least
    ``percent`` of the size of the union. ``component_id`` is the smallest id
    that a document reaches over links, and that document is ``kept``. Texts
    without words, null texts among them, are linked with nothing. Rows with
    the same id are one document with all their links; rows without an id are
    returned as kept and alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    folder, buckets = new_run_dir(spark, "near-duplicates"), bucket_count(docs)
    store = ArrayStore(folder)
    # Below this many equal values of a signature, two sets are not similar enough.
    share = percent / 100
    least_equal = VALUES * share - MARGIN * (VALUES * share * (1 - share)) ** 0.5

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                sets = shingle_sets(data, offsets, shingle_words)
                values = np.stack([signature(x) for x in sets])
                keys = np.array([[x.sum() if len(x) else 0, mix(x * _A).sum() if len(x) else 0] for x in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)), pa.array(list(map(len, sets)), pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                     pa.array([x.tobytes() for x in tree_keys(values)], pa.binary()), pa.array([x.astype(np.uint8).tobytes() for x in values], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "regions", "values"])

    sets = write_and_reload(docs.mapInArrow(
        summarise, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, regions binary, values binary"), f"{folder}-sets")
    first = write_and_reload(
        sets.filter("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first")), f"{folder}-first")
    distinct = sets.filter("n_shingles > 0").join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = np.frombuffer(b"".join(batch["regions"].to_pylist()), np.uint64)
            tree, doc = np.tile(np.arange(TREES, dtype=np.uint8), len(batch)), np.repeat(batch["doc_id"].to_numpy(), TREES)
            order = np.argsort(region)
            yield blob_rows(buckets_of(region[order], buckets), buckets, region[order], doc[order], tree[order])

    def keep_shared(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, bucket = list(batches), key[0].as_py()
        region = joined(batches, "a", np.uint64)
        order = np.argsort(region, kind="stable")
        region = region[order]
        equal = np.append(False, region[1:] == region[:-1])
        shared = equal | np.append(equal[1:], False)
        for name, column, dtype in (("members", "b", np.int64), ("trees", "c", np.uint8)):
            store.write(f"{name}-{bucket}", joined(batches, column, dtype)[order][shared])
        store.write(f"regions-{bucket}", region[shared])
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32())], names=["bucket"])

    distinct.select("doc_id", "regions").mapInArrow(deal, "bucket int, a binary, b binary, c binary").groupBy("bucket").applyInArrow(
        keep_shared, "bucket int").collect()
    # The bytes of the signatures, and those of the regions' keys, eight to a long.
    for name, column, n in (("signatures", "values", VALUES // 8), ("region_keys", "regions", TREES)):
        longs = [F.conv(F.hex(F.substring(column, 8 * i + 1, 8)), 16, -10).cast("long").alias(f"v{i}") for i in range(n)]
        store_by_id(distinct.select("doc_id", *longs), folder, buckets, name)

    def regions_of(tables: HashTables, bucket: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(tree, ids, signature bytes) of each region with several documents."""
        regions, members, trees = (tables.array(f"{n}-{bucket}", t) for n, t in (("regions", np.uint64), ("members", np.int64), ("trees", np.uint8)))
        cuts = np.append(np.flatnonzero(np.append(True, regions[1:] != regions[:-1])), len(regions)) if len(regions) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            ids = np.unique(members[a:b])
            values = np.ascontiguousarray(tables.of_ids(ids, "signatures", VALUES // 8)[1]).byteswap().view(np.uint8)
            yield int(trees[a]), ids, values

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables(folder, buckets)
        for bucket in (x for batch in batches for x in batch["id"].to_pylist()):
            found = [np.zeros((2, 0), np.int64)]
            for tree, ids, values in regions_of(tables, bucket):
                a, b = region_candidates(values, tree, least_equal)
                found.append(np.stack([ids[a], ids[b]]))
                if len(ids) > SMALL_REGION:  # the sets of all its documents are needed later
                    found.append(np.stack([ids, ids]))
            pairs = np.concatenate(found, axis=1)
            pairs = np.unique(np.stack([pairs.min(0), pairs.max(0)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    links = "a bigint, b bigint"
    parts = spark.range(0, buckets, 1, buckets)
    pairs = write_and_reload(parts.mapInArrow(candidates, links).distinct(), f"{folder}-pairs")
    store_by_id(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), folder, buckets, "wanted")

    def write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, file = HashTables(folder, buckets), TaskContext.get().partitionId() << 20
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            batch = batch.filter(pa.array(tables.of_ids(batch["doc_id"].to_numpy(), "wanted", 0)[0]))
            for row, data, offsets in text_chunks(batch["text"]):
                found = shingle_sets(data, offsets, shingle_words)
                ends = np.cumsum([0, *map(len, found)])
                store.write(f"sets-{file}", np.concatenate(found))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(found)), pa.array(np.full(len(found), file)), pa.array(ends[:-1]), pa.array(ends[1:])],
                    names=["doc_id", "file", "start", "stop"])
                file += 1

    # Written first, so that a task needs one Python worker at a time.
    places = write_and_reload(docs.mapInArrow(write_sets, "doc_id bigint, file bigint, start bigint, stop bigint"), f"{folder}-places")
    store_by_id(places, folder, buckets, "places")

    def similar(tables: HashTables, one: list[int], two: list[int]) -> bool:
        """Whether two documents are linked, given where their sets are."""
        a, b = (tables.array(f"sets-{file}", np.uint64)[start:stop] for file, start, stop in (one, two))
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, groups = HashTables(folder, buckets), _Groups()
        for batch in batches:
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            places = [tables.of_ids(x, "places", 3)[1].tolist() for x in (a, b)]
            for x, y, at_x, at_y in zip(a.tolist(), b.tolist(), *places):
                if groups.find(x) != groups.find(y) and similar(tables, at_x, at_y):
                    groups.link(x, y)
        yield groups.links()

    def join_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, groups = HashTables(folder, buckets), _Groups()
        for bucket in (x for batch in batches for x in batch["id"].to_pylist()):
            for tree, ids, values in regions_of(tables, bucket):
                if len(ids) <= SMALL_REGION:
                    continue
                known, group = tables.of_ids(ids, "groups", 1)
                group = np.where(known, group[:, 0], ids)
                places = tables.of_ids(ids, "places", 3)[1].tolist()
                keys = tables.of_ids(ids, "region_keys", TREES)[1]
                for row, others in rows_apart(values, keys, tree, group, least_equal):
                    for other in others.tolist():
                        x, y = int(group[row]), int(group[other])
                        if groups.find(x) != groups.find(y) and similar(tables, places[row], places[other]):
                            groups.link(x, y)
        yield groups.links()

    found = write_and_reload(pairs.filter("a != b").mapInArrow(confirm, links), f"{folder}-links")
    groups = connected_components(found)
    # What crowded regions hold in several groups is compared in full.
    store_by_id(groups, folder, buckets, "groups")
    more = write_and_reload(parts.mapInArrow(join_apart, links), f"{folder}-more-links")
    if not more.isEmpty():
        groups = connected_components(found.union(more))
    groups = groups.select(F.col("node").alias("first"), "component")
    firsts = first.join(groups, "first", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    return (
        sets.join(firsts, ["n_shingles", "set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest ``doc_id``.

    Rows are compared by their texts alone, so repeated rows, and rows that share
    an id or have none, are treated like any others. All rows without words stay.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicate-rows")
    # A written copy, in which every row keeps the id that it gets here.
    docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).write.option(
        "compression", "zstd").parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"), shingle_words, percent)
    groups = groups.select(F.col("doc_id").alias("id"), "component_id")
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    # Only the rows of groups with several need their own ids again.
    members = groups.join(several, "component_id").join(rows.select("id", "row.doc_id"), "id")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first")).select("first.id")
    gone = members.select("id").join(first, "id", "left_anti")
    return rows.join(gone, "id", "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
