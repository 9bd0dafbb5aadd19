"""Exact nearest neighbours by boxes of bounded size.

Training rows are dealt into boxes that are cut at medians until none holds more
than a bound. The neighbours of a row within its own box give a radius, and only
boxes that reach into it can hold nearer ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_int
from tessera.operators.trees import Tree, between, in_shares, matrix, with_leaf
from tessera.session import new_run_dir, write_and_reload

NEAR = "_query bigint, neighbor_id bigint, neighbor_label int, dist2 double"
NEAR_NAMES = ["_query", "neighbor_id", "neighbor_label", "dist2"]
#: Training rows that the driver looks at to place the cuts of one step.
SAMPLE = 1 << 17


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each row of ``a`` from each of ``b``, summed feature by feature."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        difference = x[:, None] - y
        difference *= difference
        total += difference
    return total


def nearest_within(distance: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` smallest distances of each row that are within its reach, ties to the first columns."""
    if np.isinf(reach).any() and distance.shape[1] > k:
        reach = np.fmin(reach, np.partition(distance, k - 1, axis=1)[:, k - 1])
    row, column = np.nonzero(distance <= reach[:, None])
    # Only the few that are left are sorted.
    order = np.lexsort((column, distance[row, column], row))
    row, column = row[order], column[order]
    nearest = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[nearest], column[nearest]


def cut_at_medians(tree: Tree, node: int, x: np.ndarray, parts: int) -> None:
    """Cut a box into about ``parts`` boxes, each time along the feature in which its rows differ most."""
    if parts <= 1 or len(x) < 2:
        return
    feature = int(np.argmax(np.ptp(x, axis=0)))
    values = np.unique(x[:, feature])
    if len(values) < 2:
        return
    at = min(max(int(np.searchsorted(values, np.median(x[:, feature]), "right")), 1), len(values) - 1)
    threshold = between(values[at - 1], values[at])
    left, right = tree.split(node, feature, threshold)
    goes_left = x[:, feature] <= threshold
    cut_at_medians(tree, left, x[goes_left], parts // 2)
    cut_at_medians(tree, right, x[~goes_left], parts - parts // 2)


def bounded_boxes(train: DataFrame, features: Sequence[str], id_col: str, bound: int) -> tuple[Tree, dict[int, int]]:
    """(boxes with at most ``bound`` rows each, their row counts). Equal rows must be fewer than the bound."""
    tree, full = Tree(), {0: train.count()}
    sizes = {}
    for step in range(1, 1000):
        sizes |= {box: n for box, n in full.items() if n <= bound}
        full = {box: n for box, n in full.items() if n > bound}
        if not full:
            break
        # A sample of each box that is too full, the same in every run.
        inside = with_leaf(train, tree, features).filter(F.col("_leaf").isin(list(full)))
        share = min(SAMPLE / sum(full.values()), 1.0) if step < 30 else 1.0
        sample = inside.filter(hash_int(f"boxes{step}", F.col(id_col)) < int(share * 2**52)).select("_leaf", *features).toArrow()
        leaves, x = sample["_leaf"].to_numpy(), matrix(sample, features)
        for box, n in full.items():
            cut_at_medians(tree, box, x[leaves == box], 2 * n // bound)
        counts = dict(with_leaf(train, tree, features).groupBy("_leaf").count().collect())
        full = {box: n for box, n in counts.items() if box not in sizes}
    return tree, sizes


def nearest_rows(train: DataFrame, test: DataFrame, features: Sequence[str], k: int, id_col: str = "id", label_col: str = "class",
                 work_dir: str | None = None, bound: int = 1 << 13) -> DataFrame:
    """The ``k`` nearest training rows of every test row: Euclidean distance, ties to the smaller id.

    Returns ``id_col, rank, neighbor_id, neighbor_label, dist2``. With fewer than
    ``k`` training rows all of them are returned. Features have no missing values.
    """
    features, work_dir = list(features), work_dir or new_run_dir(train.sparkSession, "neighbours")
    bound = max(bound, 2 * k)
    rows = train.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"), *features)
    # Of equal rows only the k with the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy(*features).orderBy("_id"))
    rows = write_and_reload(rows.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place"), f"{work_dir}/distinct")
    tree, _ = bounded_boxes(rows, features, "_id", bound)
    boxes = write_and_reload(with_leaf(rows, tree, features, "_box"), f"{work_dir}/boxes")
    edges = boxes.groupBy("_box").agg(*[F.min(c).alias(f"low_{c}") for c in features], *[F.max(c).alias(f"high_{c}") for c in features]).toArrow()
    numbers, low, high = edges["_box"].to_numpy(), matrix(edges, [f"low_{c}" for c in features]), matrix(edges, [f"high_{c}" for c in features])

    def nearest(queries: pa.Table, box: pa.Table) -> pa.Table:
        """The nearest rows of one box, no farther than what each query has already."""
        x, ids, labels = matrix(box, features), box["_id"].to_numpy(), box["_label"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        x, ids, labels = x[by_id], ids[by_id], labels[by_id]
        found = []
        points, query_ids, reach = matrix(queries, features), queries["_query"].to_numpy(), queries["_reach"].to_numpy()
        # So few at a time that their distances stay in the processor's cache.
        for start in range(0, len(points) if len(ids) else 0, 16):
            distance = squared_distances(points[start : start + 16], x)
            query, best = nearest_within(distance, reach[start : start + 16], k)
            found.append((query_ids[start + query], ids[best], labels[best], distance[query, best]))
        return pa.table([np.concatenate(parts) for parts in zip(*found)], names=NEAR_NAMES) if found else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.float64())], names=NEAR_NAMES)

    def search(queries: DataFrame, name: str) -> DataFrame:
        sides = in_shares(queries, boxes, "_box", bound)
        grouped = [side.groupBy("_box", "_share") for side in sides]
        return write_and_reload(grouped[0].cogroup(grouped[1]).applyInArrow(nearest, NEAR), f"{work_dir}/{name}")

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with every other box that its reach touches."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                x, gap = matrix(some, features), 0.0
                for i in range(len(features)):
                    side = np.maximum(np.maximum(low[:, i] - x[:, i : i + 1], x[:, i : i + 1] - high[:, i]), 0.0)
                    gap = gap + side * side
                # Rounding must not hide a box that is only just within reach.
                near = gap * (1 - 1e-9) <= some["_reach"].to_numpy()[:, None]
                query, box = np.nonzero(near & (numbers != some["_box"].to_numpy()[:, None]))
                out = some.take(pa.array(query))
                yield out.set_column(out.schema.get_field_index("_box"), "_box", pa.array(numbers[box].astype(np.int32)))

    queries = with_leaf(test.select(F.col(id_col).cast("long").alias("_query"), *features), tree, features, "_box")
    own = search(queries.withColumn("_reach", F.lit(float("inf"))), "own")
    reach = own.groupBy("_query").agg(F.when(F.count("*") >= k, F.max("dist2")).alias("_found"))
    queries = queries.join(reach, "_query", "left").select("_query", *features, "_box", F.coalesce("_found", F.lit(float("inf"))).alias("_reach"))
    pairs = write_and_reload(queries.mapInArrow(reached, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in queries.schema)), f"{work_dir}/pairs")
    rank = F.row_number().over(Window.partitionBy("_query").orderBy("dist2", "neighbor_id"))
    return (own.unionByName(search(pairs, "others")).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("_query").alias(id_col), "rank", "neighbor_id", "neighbor_label", "dist2"))
