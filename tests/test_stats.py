"""Descriptive statistics: quartile rules, histograms, correlation."""

import math

import numpy as np

from tessera.operators import stats


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert r["count"] == 4 and (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_box_stats_positions(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0)], "g int, x double")
    r = stats.box_stats(df, "x", "g").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.5, 2.5, 6.5)
    assert r["outliers"] == 0 and r["whisker_high"] == 10.0


def test_fixed_histogram_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (11.0,), (100.0,), (101.0,), (None,)], "x double")
    got = {r["bin"]: r["films"] for r in stats.fixed_histogram(df, "x", 0.0, 100.0, 10).collect()}
    assert got[1] == 2 and got[2] == 1 and got[10] == 1 and sum(got.values()) == 4


def test_density_histogram_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 3, 7, 12, 55, 99, 100, 41]], "x double")
    rows = stats.density_histogram(df, "x", 6).collect()
    width = rows[0]["upper"] - rows[0]["lower"]
    assert width == 20.0 and len(rows) == 5
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in rows), 1.0)


def test_pretty_width():
    assert stats.pretty_width(0, 100, 6) == 20
    assert stats.pretty_width(0.1, 0.9, 6) == 0.2


def test_correlation_pairwise_complete(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=50)
    b = a * 0.5 + rng.normal(size=50)
    rows = [(float(x), None if i % 7 == 0 else float(y), 3.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    keep = [i for i in range(50) if i % 7 != 0]
    want = np.corrcoef(a[keep], b[keep])[0, 1]
    assert math.isclose(got[("a", "b")], want, rel_tol=1e-9) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None


def test_null_counts_include_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column"]: r["missing"] for r in stats.null_counts(df).collect()}
    assert got == {"x": 2, "s": 1}
