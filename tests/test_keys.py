"""Keyed operators: first row per key, dense ids, prefix sums and ranks."""

import random

from pyspark.sql import functions as F

from tessera.operators.keys import assign_ids, first_per_key, rank_ascending, running_total


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 2, "y"), ("a", 1, "z"), ("b", None, "q"), ("b", None, "p")],
        "k string, n int, s string",
    )
    got = {r["k"]: (r["n"], r["s"]) for r in first_per_key(df, ["k"], ["n"]).collect()}
    assert got == {"a": (1, "z"), "b": (None, "p")}


def test_assign_ids_dense_unique_and_partition_free(spark):
    rows = [(i % 37, f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    one = {(r["a"], r["b"]): r["id"] for r in assign_ids(df, "id", ["a", "b"], start=10).collect()}
    two = {(r["a"], r["b"]): r["id"] for r in assign_ids(df.repartition(7), "id", ["a", "b"], start=10).collect()}
    assert sorted(one.values()) == list(range(10, 510))
    assert one == two


def test_running_total_matches_cumsum(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "o int, v int").repartition(5)
    got = {r["o"]: r["cum"] for r in running_total(df, ["o"], "v", "cum", buckets=6).collect()}
    total = 0
    for o, v in rows:
        total += v
        assert got[o] == total


def test_rank_ascending_ties_share_and_gap(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 9)], "k string, v int")
    got = {r["k"]: r["r"] for r in rank_ascending(df, "v", "r").collect()}
    assert got == {"c": 1, "a": 2, "b": 2, "d": 4}
    got = {r["k"]: r["r"] for r in rank_ascending(df, "v", "r", descending=True).collect()}
    assert got == {"d": 1, "a": 2, "b": 2, "c": 4}
