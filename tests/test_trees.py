"""Decision trees grown over many tasks are those that one task grows."""

import numpy as np
import pytest

from tessera.operators.trees import DecisionTree, best_split, grow_tree

NAMES = ["a", "b", "c"]


def made_up_rows(n, classes):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 3)).round(1)  # many equal values
    x[: n // 3] = x[0]  # rows that nothing tells apart, of several classes
    y = (x[:, 0] * x[:, 1] > 0).astype(int) + rng.integers(0, classes - 1, n)
    return x, y


@pytest.mark.parametrize("small, classes", [(25, 2), (60, 3), (10_000, 2)])
def test_equals_the_tree_of_one_task(spark, tmp_path, small, classes):
    x, y = made_up_rows(500, classes)
    rows = [(i, *map(float, r), int(c)) for i, (r, c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, class int").repartition(5)
    tree = DecisionTree(df, NAMES, "class", small, str(tmp_path))
    plain = grow_tree(x, y, classes)
    unseen = np.random.default_rng(9).normal(size=(300, 3))
    both = np.concatenate([x, unseen])
    test = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(both)], "id long, a double, b double, c double")
    got = {r.id: r.predicted for r in tree.predict(test).collect()}
    assert [got[i] for i in range(len(both))] == np.asarray(plain.value)[plain.leaf_of(both)].tolist()
    if small < 100:
        assert len(tree.open) > 1


def test_training_rows_get_their_class_unless_equal_rows_differ():
    x, y = made_up_rows(500, 3)
    tree = grow_tree(x, y, 3)
    predicted = np.asarray(tree.value)[tree.leaf_of(x)]
    for row in np.unique(x, axis=0):
        same = (x == row).all(1)
        assert (predicted[same] == np.bincount(y[same]).argmax()).all()


def test_best_split_is_the_best_of_all():
    x, y = made_up_rows(60, 2)
    def impurity(f, t):
        sides = [y[x[:, f] <= t], y[x[:, f] > t]]
        return sum(len(s) - sum((s == c).sum() ** 2 for c in (0, 1)) / len(s) for s in sides if len(s))
    every = [(impurity(f, t), f, t) for f in range(3) for t in np.unique(x[:, f])[:-1]]
    assert impurity(*best_split(x, y, 2)) == pytest.approx(min(every)[0])


def test_one_class_and_no_rows(spark):
    schema = "a double, b double, c double, class int"
    rows = spark.createDataFrame([(1.0, 2.0, 3.0, 1)] * 3, schema)
    for train, want in ((rows, 1), (rows.limit(0), 0)):
        assert {r.predicted for r in DecisionTree(train, NAMES, "class").predict(rows).collect()} == {want}
