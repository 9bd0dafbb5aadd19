"""Direction labels, non-overlapping pattern counts, predictions and equity curves."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import sequences as seq


def _series(spark, labels_by_ticker):
    rows = []
    for t, labels in labels_by_ticker.items():
        d = dt.date(2016, 1, 4)
        for lab in labels:
            r = 0.01 if lab == "+" else -0.01
            rows.append((t, d, d.year, r, lab, "train"))
            d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "ticker string, trade_date date, year int, daily_return double, direction string, split string")


def test_labels_of_odd_returns(spark):
    raw = spark.createDataFrame(
        [("T", "2016-01-04", 2016, 0.0), ("T", "2016-01-05", 2016, -0.01), ("T", "2016-01-06", 2016, None),
         ("T", "2016-01-07", 2016, float("nan")), ("T", "2016-01-07", 2016, float("nan"))],
        "ticker string, trade_date string, year int, daily_return double",
    )
    got = [r["direction"] for r in seq.label_series(raw).orderBy("trade_date").collect()]
    assert got == ["+", "-", "-", "-"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="+-", min_size=0, max_size=60), min_size=1, max_size=3))
def test_pattern_counts_equal_str_count(spark, strings):
    labels = {f"T{i}": s for i, s in enumerate(strings)}
    series = _series(spark, labels)
    got = {(r["ticker"], r["pattern"]): (r["non_overlapping"], r["overlapping"])
           for r in seq.pattern_count_table(series, [2, 3]).collect()}
    for t, s in labels.items():
        if not s:
            continue
        for p in seq.all_patterns([2, 3]):
            overlap = sum(1 for i in range(len(s) - len(p) + 1) if s[i:i + len(p)] == p)
            assert got[(t, p)] == (s.count(p), overlap)


def test_non_overlapping_example(spark):
    series = _series(spark, {"T": "-----+"})
    got = {r["pattern"]: r["non_overlapping"] for r in seq.pattern_counts(series, [2]).collect()}
    assert got["--"] == 2 and got["-+"] == 1


def test_equity_curves(spark):
    rows = [("T", dt.date(2019, 1, d), r, s) for d, r, s in [(2, 0.5, None), (3, 0.1, "+"), (4, -0.5, "-")]]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, daily_return double, signal string")
    strat = [r["equity"] for r in seq.equity_curve(df, df["signal"]).orderBy("trade_date").collect()]
    hold = [r["equity"] for r in seq.equity_curve(df, None).orderBy("trade_date").collect()]
    assert all(math.isclose(a, b) for a, b in zip(strat, [100, 110, 110]))
    assert all(math.isclose(a, b) for a, b in zip(hold, [100, 110, 55]))


def test_ensemble_needs_both_voters(spark):
    rows = [("T", dt.date(2019, 1, 1), "+", "+", "+"), ("T", dt.date(2019, 1, 2), "+", "-", "+"),
            ("T", dt.date(2019, 1, 3), "+", "+", "-")]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, w2 string, w3 string, w4 string")
    got = [r["ensemble"] for r in seq.ensemble_vote(df).orderBy("trade_date").collect()]
    assert got == [None, "-", "+"]
    allv = [r["ensemble"] for r in seq.ensemble_vote(df, voters=("w2", "w3", "w4")).orderBy("trade_date").collect()]
    assert allv == [None, "+", "+"]


def test_predictions_match_brute_force(spark):
    rnd = random.Random(7)
    s = "".join(rnd.choice("+-") for _ in range(80))
    rows = []
    d = dt.date(2018, 10, 1)
    for i, lab in enumerate(s):
        rows.append(("T", d, d.year if i < 50 else 2019, 0.01 if lab == "+" else -0.01))
        d += dt.timedelta(days=1)
    import pyspark.sql.functions as F

    raw = spark.createDataFrame(rows, "ticker string, trade_date date, year int, daily_return double").withColumn(
        "trade_date", F.date_format("trade_date", "yyyy-MM-dd"))
    series = seq.label_series(raw)
    got = [(r["w2"], r["w3"]) for r in seq.predict_directions(series, shift=False).orderBy("trade_date").collect()]
    for k, i in enumerate(range(50, 80)):
        for j, w in enumerate((2, 3)):
            ctx = s[i - w:i]
            want = "+" if s.count(ctx + "+") > s.count(ctx + "-") else "-"
            assert got[k][j] == want
