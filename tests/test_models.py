"""Model operators against brute force and their defining laws."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.operators.neighbours import nearest_rows


def test_smallest_by_hash_matches_brute_force(spark):
    import hashlib

    df = spark.createDataFrame([(i, i % 3) for i in range(1, 400)], "id long, g int")
    quotas = {0: 17, 1: 0, 2: 133}
    got = models.smallest_by_hash(df, quotas, "7", "id", group_col="g", bits=4).where("_pick").collect()
    picked = {r["id"] for r in got}
    want = set()
    for g, q in quotas.items():
        ids = [i for i in range(1, 400) if i % 3 == g]
        ids.sort(key=lambda i: (int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:13], 16), i))
        want |= set(ids[:q])
    assert picked == want


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(i, 1 if i % 5 < 2 else 0) for i in range(101)], "id long, class int")
    rows = models.stratified_split(df, "class", "id").groupBy("class", "split").count().collect()
    got = {(r["class"], r["split"]): r["count"] for r in rows}
    test_total = got[(0, "test")] + got[(1, "test")]
    assert test_total == math.ceil(0.3 * 101)
    assert abs(got[(1, "test")] - 41 * test_total / 101) < 1


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    train = rng.normal(size=(300, 3))
    train[150:170] = train[130:150]  # exact copies: equal distances, ties go to the smaller id
    test = rng.normal(size=(40, 3))
    test[0] = [9.0, 9.0, 9.0]
    test[1] = train[140]
    tr = spark.createDataFrame([(i, int(i % 2), *map(float, x)) for i, x in enumerate(train)], "id long, class int, a double, b double, c double")
    te = spark.createDataFrame([(1000 + i, 0, *map(float, x)) for i, x in enumerate(test)], "id long, class int, a double, b double, c double")
    nb = nearest_rows(tr, te, ["a", "b", "c"], 4).collect()
    got = {}
    for r in nb:
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    for j, x in enumerate(test):
        d = [(sum((float(x[k]) - float(t[k])) * (float(x[k]) - float(t[k])) for k in range(3)), i) for i, t in enumerate(train)]
        want = [i for _, i in sorted(d)[:4]]
        assert [n for _, n in sorted(got[1000 + j])] == want


def test_knn_vote_ties_to_lower_label(spark):
    nb = spark.createDataFrame([(1, 1, 10, 1, 0.1), (1, 2, 11, 0, 0.2)], "id long, rank int, neighbor_id long, neighbor_label int, dist2 double")
    assert models.knn_vote(nb, 2).first()["predicted"] == 0


def test_gaussian_nb_matches_formula(spark):
    rows = [(0, 0.0), (0, 1.0), (0, 2.0), (1, 5.0), (1, 7.0)]
    df = spark.createDataFrame(rows, "class int, x double")
    m = models.fit_gaussian_nb(df, ["x"], "class")
    allvar = np.var([r[1] for r in rows])
    assert math.isclose(m[0]["var"][0], np.var([0, 1, 2]) + 1e-9 * allvar)
    assert math.isclose(m[1]["prior"], 0.4)


def test_kmeans_laws_on_planted_clusters(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(0, 0.3, size=(60, 2)), rng.normal(5, 0.3, size=(60, 2))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, a double, b double")
    cost, centres = models.kmeans_best(df, ["a", "b"], "id", 2, restarts=4, seed="3")
    centres = sorted(centres)
    assert abs(centres[0][0]) < 0.3 and abs(centres[1][0] - 5) < 0.3
    labelled = df.withColumn("c", models.assign_clusters(df, ["a", "b"], centres)).toPandas()
    for j, c in enumerate(centres):
        mean = labelled[labelled.c == j][["a", "b"]].mean().to_numpy()
        assert np.allclose(mean, c, atol=1e-9)


def test_random_starts_are_the_smallest_hashes_of_each_start(spark):
    import hashlib

    df = spark.range(3000).select("id", F.col("id").cast("double").alias("a"))
    starts = models.random_starts(df, ["a"], "id", [2, 5], 3, "s")
    for k in (2, 5):
        for r in range(3):
            ids = sorted(range(3000), key=lambda i: hashlib.md5(f"s:{k}:{r}:{i}".encode()).hexdigest()[:13])
            assert starts[k][r] == [[float(i)] for i in ids[:k]]
    assert models.random_starts(df.where("id < 3"), ["a"], "id", [5], 1, "s")[5][0] != []


def test_lloyd_runs_starts_of_different_sizes_together(spark):
    """A row as near to two centres counts once, for the first."""
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,), (12.0,)], "a double").repartition(2)
    (two, centres), (three, finer), (one, _) = models.lloyd(df, ["a"], [[[0.0], [2.0]], [[0.0], [2.0], [12.0]], [[3.0]]])
    assert centres == [[1.0], [11.0]] and math.isclose(two, 4.0)
    assert finer == [[0.5], [2.0], [11.0]] and math.isclose(three, 2.5)
    assert math.isclose(one, sum((x - 5) ** 2 for x in (0, 1, 2, 10, 12)))


def test_kmeans_curve_never_rises(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(200, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id long, a double, b double")
    curve = models.kmeans_curve(df, ["a", "b"], "id", range(2, 6), restarts=3, seed="1")
    vals = [curve[k] for k in range(2, 6)]
    assert all(b <= a for a, b in zip(vals, vals[1:]))


def test_logistic_gradient_is_zero(spark, sf001):
    from tessera.plans.fraud import Z, FraudStudy

    study = FraudStudy(spark, sf001)
    b, w = study.logistic
    train = study.train.select("class", *Z).toPandas()
    x = train[Z].to_numpy()
    y = train["class"].to_numpy()
    p = 1 / (1 + np.exp(-(x @ np.array(w) + b)))
    grad_w = np.array(w) + x.T @ (p - y)
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_tree_fits_training_rows(spark, sf001):
    from tessera.plans.fraud import FraudStudy

    study = FraudStudy(spark, sf001)
    preds = study.tree_predictions(study.train)
    wrong = preds.where(F.col("predicted") != F.col("class")).count()
    assert wrong == 0
    test = study.tree_predictions().toPandas()
    majority = max(test["class"].mean(), 1 - test["class"].mean())
    assert (test["predicted"] == test["class"]).mean() > majority
