"""Exact nearest vectors by integer inner product, with KD-trees per shard.

Vectors are stored in shards of a few thousand. A shard is cut at medians of
its widest component until its leaves are small, and each leaf keeps its tight
bounding box. A query visits leaves in order of the largest product that
their boxes allow, and stops when no box can reach its k-th best score. That
score is found in one shard first and then carried from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_and_reload

SHARD_ROWS = 8192
LEAF_ROWS = 256
#: So many queries are sent to all tasks at once: 8 MB for 64 components.
QUERIES_AT_ONCE = 16_384
SCALE = 256
_RESULT = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or missing components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of two integer matrices, by floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**53 else a @ b.T


def median_leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf after median splits along the widest component."""
    leaves, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        part = vectors[rows]
        if len(rows) <= LEAF_ROWS or not (width := part.max(0) - part.min(0)).any():
            leaves += np.array_split(rows, max(1, -(-len(rows) // LEAF_ROWS)))
            continue
        order = np.argsort(part[:, width.argmax()], kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def build_shards(vectors: DataFrame, path: str) -> DataFrame:
    """Store ``vectors`` (``vec_id``, ``vector`` of longs) as shards with their trees."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                for at in range(0, len(rows), SHARD_ROWS):
                    part = batch.take(pa.array(rows[at : at + SHARD_ROWS]))
                    x = part["vector"].flatten().to_numpy().reshape(len(part), dim)
                    leaves = median_leaves(x)
                    order = np.concatenate(leaves)
                    low, high = (np.stack([f(x[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
                    fields = [part["vec_id"].to_numpy()[order], x[order], np.cumsum([0, *map(len, leaves)]), low, high]
                    yield pa.RecordBatch.from_arrays([pa.array([int(dim)], pa.int32())] + [pa.array([f.astype(np.int64).tobytes()]) for f in fields],
                                                     names=["dim", "ids", "vectors", "leaves", "low", "high"])

    return write_and_reload(vectors.mapInArrow(build, "dim int, ids binary, vectors binary, leaves binary, low binary, high binary"), path)


class Best:
    """The k best (score, smaller id first) candidates of each query so far."""

    def __init__(self, query_ids: np.ndarray, k: int, at_least: np.ndarray):
        self.query_ids, self.k, self.floor = query_ids, k, at_least.copy()
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth = rank == self.k - 1
        self.floor[query[kth]] = np.maximum(self.floor[query[kth]], scores[kth])
        self.query, self.ids, self.scores = (x[rank < self.k] for x in (query, ids, scores))

    def search(self, queries: np.ndarray, shard: dict) -> None:
        """Look through one shard, best boxes first."""
        dim = shard["dim"]
        ids, cuts = (np.frombuffer(shard[x], np.int64) for x in ("ids", "leaves"))
        x, low, high = (np.frombuffer(shard[c], np.int64).reshape(n, dim) for c, n in (("vectors", len(ids)), ("low", len(cuts) - 1), ("high", len(cuts) - 1)))
        most = np.maximum(queries, 0).astype(float) @ high.T.astype(float) + np.minimum(queries, 0).astype(float) @ low.T.astype(float)
        most += np.abs(most) * 1e-9 + 1  # above any rounding
        order = np.argsort(-most, axis=1)
        active = np.arange(len(queries))
        for turn in range(len(low)):
            leaf = order[active, turn]
            active = active[most[active, leaf] >= self.floor[active]]
            if not len(active):
                break
            leaf = order[active, turn]
            found = []
            for i in np.unique(leaf):
                who, rows = active[leaf == i], slice(cuts[i], cuts[i + 1])
                scores = dot(queries[who], x[rows])
                good = (scores >= self.floor[who][:, None]) & (ids[rows] != self.query_ids[who][:, None])
                a, b = np.nonzero(good)
                found.append((who[a], ids[rows][b], scores[a, b]))
            self.add(*map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both have ``vec_id`` and ``vector`` (array of longs). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Rows without an id take no part, a vector meets only those of its length
    (empty ones score 0 with each other),
    and rows with the query's own id are not its neighbours. Of queries with
    the same id the smallest vector is asked for.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("vec_id").cast("long"), "vector").filter("vec_id is not null") for x in (vectors, queries))
    shards = build_shards(vectors, new_run_dir(spark, "vector-shards"))
    queries = write_and_reload(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), new_run_dir(spark, "vector-queries"))
    out = new_run_dir(spark, "nearest-vectors")
    spark.createDataFrame([], _RESULT).write.parquet(out)
    for dim, n in sorted((row[0], row[1]) for row in queries.groupBy(F.size("vector")).count().collect()):
        blocks = -(-n // QUERIES_AT_ONCE)
        own, first = shards.filter(F.col("dim") == dim), None
        for block in range(blocks):
            rows = queries.filter((F.size("vector") == dim) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            asked = rows["vec_id"].to_numpy(), rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), dim)
            first = first or [row.asDict() for row in own.limit(1).collect()]
            start = Best(asked[0], k, np.full(len(asked[0]), np.iinfo(np.int64).min))
            for shard in first:
                start.search(asked[1], shard)
            own.mapInArrow(_searcher(spark.sparkContext.broadcast((*asked, start.floor)), k), _RESULT).write.mode("append").parquet(out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return spark.read.parquet(out).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _searcher(asked, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, floor = asked.value
        best = Best(ids, k, floor)
        for batch in batches:
            for i in range(len(batch)):
                best.search(queries, batch.slice(i, 1).to_pylist()[0])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.ids), pa.array(best.scores)],
                                         names=["query_id", "vec_id", "score"])

    return search


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").filter(usable(F.col("embedding")))
    scaled = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    return nearest(scaled, scaled.filter(F.col("vec_id") % 50 == 0))
