"""Nearest neighbours through small boxes against a comparison of all rows."""

import numpy as np
import pytest

from tessera.operators.neighbours import bounded_boxes, nearest_rows, nearest_within
from tessera.operators.trees import with_leaf

NAMES = ["a", "b"]


def made_up_rows(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2)) * [1, 0.01]
    x[: n // 3] = x[0]  # a third of all rows are equal
    x[n // 2 : n // 2 + 20] = x[n // 2 : n // 2 + 20].round(1)
    x[-3:] = [[1e6, 0], [-40, 40], [0, 1e-9]]
    return x


@pytest.mark.parametrize("bound, n", [(8, 400), (64, 400), (8, 2)])
def test_equals_a_comparison_of_all_rows(spark, tmp_path, bound, n):
    train, test = (made_up_rows(400, 3)[-n:], made_up_rows(150, 4))
    frames = [spark.createDataFrame([(i + start, i % 3, *map(float, r)) for i, r in enumerate(x)], "id long, class int, a double, b double").repartition(3)
              for x, start in ((train, 0), (test, 1000))]
    got = {}
    for r in nearest_rows(*frames, NAMES, 3, work_dir=str(tmp_path), bound=bound).collect():
        got.setdefault(r.id, []).append((r["rank"], r.neighbor_id, r.neighbor_label, r.dist2))
    for i, row in enumerate(test):
        near = sorted((sum((float(p) - float(q)) ** 2 for p, q in zip(row, other)), j) for j, other in enumerate(train))[:3]
        assert sorted(got[1000 + i]) == [(rank, j, j % 3, pytest.approx(d)) for rank, (d, j) in enumerate(near, 1)]


def test_no_box_exceeds_its_bound(spark):
    x = np.unique(made_up_rows(400, 5), axis=0)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double")
    tree, sizes = bounded_boxes(df, NAMES, "id", 10)
    counts = dict(with_leaf(df, tree, NAMES).groupBy("_leaf").count().collect())
    assert counts == sizes and max(counts.values()) <= 10 and sum(counts.values()) == len(x)


def test_only_rows_within_reach_are_chosen():
    distance = np.array([[3.0, 1, 1, 1, 2], [5, 4, 3, 2, 1], [np.nan, 7, np.nan, np.nan, np.nan], [9, 9, 9, 9, 9]])
    row, column = nearest_within(distance, np.array([np.inf, 2, np.inf, 8]), 2)
    assert list(zip(row, column)) == [(0, 1), (0, 2), (1, 4), (1, 3), (2, 1)]
