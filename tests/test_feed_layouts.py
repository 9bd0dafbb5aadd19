"""Faults that only show with several files, far outliers, constant columns or groups without values."""

import numpy as np

from tessera.operators import stats
from tessera.operators.neighbours import nearest_rows
from tessera.plans import reports
from tessera.session import new_run_dir
from tessera.sources.feeds import read_feed
from tessera.streaming import current_state


def test_streams_read_folders_and_single_files(spark, sf0001):
    rows = read_feed(spark, sf0001, "permit_applications")
    want = current_state.permit_current_state_merge(spark, sf0001).count()
    folder = new_run_dir(spark, "folder-feed")
    rows.repartition(3).write.parquet(f"{folder}/permit_applications.parquet")
    assert want > 0
    assert current_state.permit_current_state_merge(spark, folder).count() == want


def test_turnaround_order_survives_several_files(spark, sf0001):
    days = [r.permit_days_to_issue for r in reports.permits_by_turnaround_report(spark, sf0001).collect()]
    some = [d for d in days if d is not None]
    assert days == sorted(some) + [None] * (len(days) - len(some))


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1 + 0.2, float(i)) for i in range(50)], "a double, b double")
    got = {(r.col_a, r.col_b): r[2] for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got["a", "b"] is None and got["b", "b"] == 1.0


def test_groups_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(None, 0), (None, 1)], "x double, grp_id int")
    got = {(r.grp, r.mean) for r in stats.grouped_moments(df, ["x"], "grp_id").collect()}
    assert got == {("all", None), ("0", None), ("1", None)}


def test_far_outliers_keep_their_neighbours(spark):
    rng = np.random.default_rng(4)
    names = [f"x{i}" for i in range(5)]
    rows = [(i, *map(float, rng.normal(size=5)), i % 2) for i in range(60)]
    far = [(100, *[40.0] * 5, 0), (101, *[-40.0] * 5, 1)]
    schema = "id long, " + ", ".join(f"{n} double" for n in names) + ", label int"
    got = nearest_rows(spark.createDataFrame(rows, schema), spark.createDataFrame(far, schema), names, 3, "id", "label",
                            new_run_dir(spark, "neighbours")).collect()
    for query in far:
        near = sorted((sum((a - b) ** 2 for a, b in zip(query[1:6], row[1:6])), row[0]) for row in rows)[:3]
        assert [r.neighbor_id for r in sorted(got, key=lambda r: r["rank"]) if r.id == query[0]] == [i for _, i in near]
