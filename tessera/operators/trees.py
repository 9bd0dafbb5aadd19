"""Exact decision trees on tables of any size.

The first levels are grown over the whole table: class counts are summed along
each feature's values, in ranges that tasks share, and every place between two
values is a possible split. A node with few enough rows is finished by one task.
The finished parts stay in a table, since an unpruned tree grows with its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_and_reload

SUBTREE = "node int, feature array<int>, threshold array<double>, left array<int>, right array<int>, value array<int>"


@dataclass
class Tree:
    """Nodes in lists: rows with ``feature <= threshold`` go left. A leaf has the feature -1 and a value."""

    feature: list[int] = field(default_factory=lambda: [-1])
    threshold: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [-1])
    right: list[int] = field(default_factory=lambda: [-1])
    value: list[int] = field(default_factory=lambda: [-1])

    def split(self, node: int, feature: int, threshold: float) -> tuple[int, int]:
        """Give a leaf two leaves below it, and return them."""
        for part, new in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1), (self.right, -1), (self.value, -1)):
            part += [new, new]
        self.feature[node], self.threshold[node] = feature, threshold
        self.left[node], self.right[node] = len(self.value) - 2, len(self.value) - 1
        return self.left[node], self.right[node]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` comes to."""
        feature, threshold, left, right = map(np.asarray, (self.feature, self.threshold, self.left, self.right))
        at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving := moving[feature[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = np.where(x[moving, feature[node]] <= threshold[node], left[node], right[node])
        return at


def between(a: float, b: float) -> float:
    """A threshold that keeps ``a`` on the left and ``b`` on the right."""
    middle = a / 2 + b / 2
    return middle if a <= middle < b else a


def best_split(x: np.ndarray, y: np.ndarray, classes: int) -> tuple[int, float] | None:
    """The feature and threshold with the least Gini impurity; of equal ones the first feature and lowest value."""
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, 0)
    n, score = np.arange(1, len(x))[:, None], 0.0
    for c in range(classes):
        below = np.cumsum(y[order] == c, axis=0)
        score = score + below[:-1] * below[:-1] / n + (below[-1] - below[:-1]) * (below[-1] - below[:-1]) / (len(x) - n)
    score = np.where(values[:-1] < values[1:], score, -1.0).T
    feature, at = np.unravel_index(np.argmax(score), score.shape)
    return (int(feature), between(values[at, feature], values[at + 1, feature])) if score[feature, at] >= 0 else None


def grow_tree(x: np.ndarray, y: np.ndarray, classes: int) -> Tree:
    """A tree without limits: a leaf has one class, or rows that no feature tells apart."""
    tree, open_nodes = Tree(), [(0, np.arange(len(x)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        counts = np.bincount(y[rows], minlength=classes)
        found = best_split(x[rows], y[rows], classes) if counts.max() < len(rows) else None
        if found is None:
            tree.value[node] = int(counts.argmax())
            continue
        goes_left = x[rows, found[0]] <= found[1]
        left, right = tree.split(node, *found)
        open_nodes += [(left, rows[goes_left]), (right, rows[~goes_left])]
    return tree


def matrix(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.stack([batch[c].to_numpy() for c in names], 1).astype(np.float64)


def with_leaf(rows: DataFrame, tree: Tree, features: Sequence[str], leaf: str = "_leaf") -> DataFrame:
    """Add the leaf that each row comes to. The tree goes with the tasks."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array(tree.leaf_of(matrix(batch, features)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, at], names=[*batch.schema.names, leaf])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(find, f"{columns}, {leaf} int")


def in_shares(rows: DataFrame, beside: DataFrame, key: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Split keys with more than ``most`` of ``rows`` into shares, and give each share all that is ``beside`` it.

    Both sides get a column ``_share``, to be grouped by along with the key.
    """
    n = dict(rows.groupBy(key).count().filter(F.col("count") > most).collect())
    shares = F.lit(1)
    if n:
        shares = F.coalesce(F.create_map(*[F.lit(v) for k, c in n.items() for v in (k, c // most + 1)])[F.col(key)], shares)
    return (rows.withColumn("_share", (F.monotonically_increasing_id() % shares).cast("int")),
            beside.withColumn("_share", F.explode(F.sequence(F.lit(0), (shares - 1).cast("int")))))


class DecisionTree:
    """A Gini tree grown until its leaves are pure, with class labels from 0 on.

    ``train`` has ``features`` without missing values and an integer ``label``.
    A leaf whose rows cannot be told apart takes their most frequent class, the
    lower one of ties. Nodes with at most ``small`` rows are finished by one task.
    """

    def __init__(self, train: DataFrame, features: Sequence[str], label: str, small: int = 1 << 16, work_dir: str | None = None):
        self.features, self.small = list(features), small
        self.top, self.open = Tree(), []
        self.work_dir = work_dir or new_run_dir(train.sparkSession, "tree")
        rows = train.select(*features, F.col(label).cast("int").alias("_label"))
        counts = dict(rows.groupBy("_label").count().collect())
        classes = max(counts, default=0) + 1
        large = self._settle({0: [counts.get(c, 0) for c in range(classes)]})
        cuts = self._cuts(rows, sum(counts.values())) if large else None
        while large:
            inside = with_leaf(rows, self.top, self.features).filter(F.col("_leaf").isin(large))
            found = {r["_leaf"]: r for r in self._splits(inside, classes, cuts).collect()}
            below = {}
            for node in large:
                if r := found.get(node):
                    children = self.top.split(node, r["feature"], between(r["value"], r["next"]))
                    below |= dict(zip(children, (r["left"], r["right"])))
            large = self._settle(below)
        self.subtrees = self._finish(rows, classes)

    def _settle(self, counts: dict[int, list[int]]) -> list[int]:
        """Give new leaves their class, and return those with too many rows for one task.

        One that turns out to be inseparable keeps its most frequent class.
        """
        mixed = {node: sum(c) for node, c in counts.items() if max(c) < sum(c)}
        for node, c in counts.items():
            self.top.value[node] = int(np.argmax(c))
        self.open += [node for node, n in mixed.items() if n <= self.small]
        return [node for node, n in mixed.items() if n > self.small]

    def _cuts(self, rows: DataFrame, n: int) -> list[list[float]]:
        """Values that part each feature into ranges of about ``small`` rows. Any values do; these share the work well."""
        ranges = n // self.small + 1
        return [sorted(set(c)) for c in rows.approxQuantile(self.features, [i / ranges for i in range(1, ranges)], 0.1 / ranges)]

    def _splits(self, rows: DataFrame, classes: int, cuts: list[list[float]]) -> DataFrame:
        """The best split of each node in ``_leaf``, with the class counts on both sides."""
        sums = [f"c{i}" for i in range(classes)]
        long = rows.select("_leaf", "_label", F.posexplode(F.array(*self.features)).alias("feature", "value"))
        values = long.groupBy("_leaf", "feature", "value").agg(*[F.count_if(F.col("_label") == i).alias(c) for i, c in enumerate(sums)])
        limits = F.array(*[F.array(*map(F.lit, c)).cast("array<double>") for c in cuts])[F.col("feature")]
        values = values.withColumn("range", F.size(F.filter(limits, lambda cut: cut < F.col("value"))))
        ranges = values.groupBy("_leaf", "feature", "range").agg(*[F.sum(c).alias(f"of_{c}") for c in sums], F.min("value").alias("lowest"))
        whole = Window.partitionBy("_leaf", "feature")
        along = whole.orderBy("range")
        ranges = ranges.select(
            "_leaf", "feature", "range", F.lead("lowest").over(along).alias("beyond"),
            *[(F.sum(f"of_{c}").over(along) - F.col(f"of_{c}")).alias(f"before_{c}") for c in sums],
            *[F.sum(f"of_{c}").over(whole).alias(f"all_{c}") for c in sums])
        inside = Window.partitionBy("_leaf", "feature", "range").orderBy("value")
        left = [F.col(f"before_{c}") + F.sum(c).over(inside) for c in sums]
        places = values.join(ranges, ["_leaf", "feature", "range"]).select(
            "_leaf", "feature", "value", F.coalesce(F.lead("value").over(inside), "beyond").alias("next"),
            F.array(*left).alias("left"), F.array(*[F.col(f"all_{c}") - x for c, x in zip(sums, left)]).alias("right")).filter("next is not null")
        n_left, n_right = (F.aggregate(side, F.lit(0).cast("bigint"), lambda a, b: a + b) for side in ("left", "right"))
        score = F.lit(0.0)
        for i in range(classes):
            for side, n in (("left", n_left), ("right", n_right)):
                score = score + F.col(side)[i] * F.col(side)[i] / n
        first = F.struct(score.alias("score"), -F.col("feature"), -F.col("value"))
        return places.groupBy("_leaf").agg(F.max_by(F.struct("feature", "value", "next", "left", "right"), first).alias("best")).select("_leaf", "best.*")

    def _finish(self, rows: DataFrame, classes: int) -> DataFrame:
        """The trees below the open nodes, one task for each node."""
        features = self.features

        def grow(key: tuple, table: pa.Table) -> pa.Table:
            tree = grow_tree(matrix(table, features), table["_label"].to_numpy(), classes)
            parts = [tree.feature, tree.threshold, tree.left, tree.right, tree.value]
            return pa.table([[key[0].as_py()], *([p] for p in parts)], schema=pa.schema(
                [("node", pa.int32())] + [(n, pa.list_(pa.float64() if n == "threshold" else pa.int32())) for n in ("feature", "threshold", "left", "right", "value")]))

        inside = with_leaf(rows, self.top, features).filter(F.col("_leaf").isin(self.open))
        return write_and_reload(inside.groupBy("_leaf").applyInArrow(grow, SUBTREE), f"{self.work_dir}/subtrees")

    def predict(self, rows: DataFrame, prediction: str = "predicted") -> DataFrame:
        """Add the class of each row. Rows of one node are shared out over tasks if there are many."""
        features, top, names = self.features, self.top, rows.columns
        placed = with_leaf(rows, top, features)
        placed, trees = in_shares(placed, self.subtrees.withColumnRenamed("node", "_leaf"), "_leaf", self.small)

        def follow(table: pa.Table, below: pa.Table) -> pa.Table:
            if below.num_rows:
                tree = Tree(*(below[c][0].values.to_numpy() for c in ("feature", "threshold", "left", "right", "value")))
                found = np.asarray(tree.value)[tree.leaf_of(matrix(table, features))] if table.num_rows else []
            else:
                found = np.asarray(top.value)[table["_leaf"].to_numpy()]
            return table.select(names).append_column(prediction, pa.array(found, pa.int32()))

        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        key = ["_leaf", "_share"]
        return placed.groupBy(*key).cogroup(trees.groupBy(*key)).applyInArrow(follow, f"{columns}, {prediction} int")
