"""Exact bucketed quantiles against Spark's exact percentile."""

import random

from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def test_matches_percentile_with_hot_values(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(4):
        for _ in range(300):
            v = 5.0 if rnd.random() < 0.35 else rnd.choice([rnd.gauss(0, 3), float(rnd.randint(-20, 20))])
            rows.append((g if g < 3 else None, v))
    rows += [(7, 1.0), (8, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, ["g"], "x", probs, max_sort=40, buckets=8).collect()}
    want = df.where("x is not null").groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()
    n = 0
    for r in want:
        for p, q in zip(probs, r["q"]):
            assert abs(got[(r["g"], p)] - q) < 1e-9
            n += 1
    assert n == len(got)


def test_whole_table(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, [], "x", [0.25, 0.5, 0.75], max_sort=2, buckets=2).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_box_plot_positions_through_buckets(spark):
    from tessera.operators.quantiles import box_plot_position

    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 10]] + [(2, float(v)) for v in range(40)],
                               "g int, x double")
    got = {(r["g"], r["p"]): r["quantile"]
           for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], max_sort=3, buckets=4,
                                    position=box_plot_position).collect()}
    assert (got[(1, 0.25)], got[(1, 0.5)], got[(1, 0.75)]) == (1.5, 2.5, 6.5)
    assert (got[(2, 0.25)], got[(2, 0.5)], got[(2, 0.75)]) == (9.5, 19.5, 29.5)


def test_equals_a_full_sort_in_every_run(spark):
    """Values of both signs and all sizes, with repeats, through steps of a few bits and of many."""
    rnd = random.Random(5)
    values = [0.0, -0.0, 1e-310, -1e300, 1e300, float("inf")] + [rnd.choice([-1, 1]) * 10 ** rnd.uniform(-20, 20) for _ in range(200)]
    values += [7.25] * 100 + [float(i) for i in range(-20, 20)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    probs = [i / (len(values) - 1) for i in range(0, len(values), 23)]
    for partitions, buckets in ((1, 4), (7, 1 << 16), (3, 1 << 16)):
        got = {r.p: r.quantile for r in exact_quantiles(df.repartition(partitions), [], "x", probs, max_sort=3, buckets=buckets,
                                                        position=lambda n, p: F.round((n - 1) * p)).collect()}
        assert got == {p: ordered[round(p * (len(values) - 1))] for p in probs}
