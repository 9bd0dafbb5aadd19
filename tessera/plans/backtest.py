"""Stock direction jobs: label days up or down, learn which short up/down
patterns precede which, predict each test day, vote, score and compound.

Training years are before 2019, test years from 2019. Every job reads the
daily returns feed with its schema and works on all tickers at once.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import sequences as seq
from tessera.session import new_run_dir, write_and_reload
from tessera.sources.feeds import read_feed


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.label_series(read_feed(spark, tables_dir, "daily_returns"))


def label_return_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trading day of every ticker, labelled up or down, with its split."""
    return _series(spark, tables_dir).select("ticker", "trade_date", "daily_return", "direction", "split")


def direction_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of up and down days per ticker in the training years."""
    return seq.direction_prior(_series(spark, tables_dir))


def pattern_probability(spark: SparkSession, tables_dir: str, a: str = "--+", b: str = "---") -> DataFrame:
    """Chance that pattern ``a`` rather than ``b`` occurs in each training string."""
    return seq.pattern_probability(_series(spark, tables_dir), a, b)


def reversal_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(up after k downs) and P(down after k ups), k = 1..3, per ticker."""
    return seq.reversal_probabilities(_series(spark, tables_dir))


def series_pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 60 patterns of length 2..5 per ticker, counted without and with overlap."""
    return seq.pattern_count_table(_series(spark, tables_dir), range(2, 6))


def _predictions(spark, tables_dir, train_only: bool = False) -> DataFrame:
    series = _series(spark, tables_dir)
    if train_only:
        return seq.predict_directions(series, fit_split="train", shift=False)
    return seq.predict_directions(series)


def predict_next_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width 2, 3 and 4 predictions fitted on the whole sequence, stored one test row late."""
    return _predictions(spark, tables_dir).select("ticker", "trade_date", "direction", "w2", "w3", "w4")


def predict_next_direction_train_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free predictions: patterns from training years, kept on the predicted row."""
    return _predictions(spark, tables_dir, train_only=True).select(
        "ticker", "trade_date", "direction", "w2", "w3", "w4"
    )


def _voted(spark, tables_dir) -> DataFrame:
    return seq.ensemble_vote(_predictions(spark, tables_dir))


def ensemble_direction_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensemble of the width-2 and width-3 votes per test day."""
    return _voted(spark, tables_dir).select("ticker", "trade_date", "ensemble")


def score_direction_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and percentage scores per ticker and predictor."""
    return seq.score_predictions(_voted(spark, tables_dir))


def _strategy_rows(voted: DataFrame) -> DataFrame:
    return voted.select(
        "ticker", "trade_date", "daily_return",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("strategy"), F.col(p).alias("signal")) for p in seq.PREDICTORS
        ])).alias("_s"),
    ).select("ticker", "_s.strategy", "trade_date", "daily_return", "_s.signal")


def signal_strategy_equity_curves(voted: DataFrame) -> DataFrame:
    rows = _strategy_rows(voted)
    return seq.equity_curve(rows, F.col("signal"), by=("ticker", "strategy"))


def signal_strategy_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity of 100 invested only on days each predictor says up."""
    return signal_strategy_equity_curves(_voted(spark, tables_dir)).select(
        "ticker", "strategy", "trade_date", "equity"
    )


def buy_and_hold_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity of holding 100 of each ticker through the test years."""
    test = _series(spark, tables_dir).where(F.col("split") == "test")
    return seq.equity_curve(test, None).select("ticker", "trade_date", "equity")


def backtest_summary(voted: DataFrame, signal_curves: DataFrame, hold_curves: DataFrame,
                     scores: DataFrame) -> DataFrame:
    """Final equity and accuracy per ticker and strategy ('hold' has no accuracy)."""
    curves = signal_curves.select("ticker", "strategy", "trade_date", "equity").unionByName(
        hold_curves.select("ticker", F.lit("hold").alias("strategy"), "trade_date", "equity")
    )
    final = curves.groupBy("ticker", "strategy").agg(
        F.max_by("equity", "trade_date").alias("final_equity")
    )
    days = voted.groupBy("ticker").agg(F.count(F.lit(1)).cast("bigint").alias("test_days"))
    acc = scores.select("ticker", F.col("predictor").alias("strategy"), "accuracy")
    return final.join(days, "ticker").join(acc, ["ticker", "strategy"], "left").select(
        "ticker", "strategy", "test_days", "final_equity", "accuracy"
    )


def direction_strategy_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, label, split, predict, vote, score and compound; one row per ticker and strategy.

    Per-day predictions and equity curves are written under ``out_dir``
    (default: a fresh folder in the shared checkpoint folder).
    """
    out_dir = out_dir or new_run_dir(spark, "backtest")
    series = _series(spark, tables_dir)
    voted = write_and_reload(seq.ensemble_vote(seq.predict_directions(series)), f"{out_dir}/predictions")
    signal_curves = write_and_reload(signal_strategy_equity_curves(voted), f"{out_dir}/signal_equity")
    hold = write_and_reload(
        seq.equity_curve(series.where(F.col("split") == "test"), None), f"{out_dir}/hold_equity"
    )
    return backtest_summary(voted, signal_curves, hold, seq.score_predictions(voted))


def ticker_pattern_stability(spark: SparkSession, tables_dir: str, cut: str = "2017-07-01") -> DataFrame:
    """How the chance of an up day after each three-day pattern changed between the halves of the training years."""
    train = _series(spark, tables_dir).where(F.col("split") == "train")
    first = F.col("trade_date") < F.lit(cut).cast("date")
    label, pattern = F.substring("pattern", 4, 1), F.substring("pattern", 1, 3)
    counts = [
        seq.pattern_counts(train.where(half), [4]).groupBy("ticker", pattern.alias("pattern")).agg(
            F.sum("non_overlapping").alias(f"{name}_count"),
            F.sum(F.when(label == seq.UP, F.col("non_overlapping")).otherwise(0)).alias(f"{name}_up"))
        for name, half in (("first", first), ("second", ~first))
    ]
    rows = train.select("ticker").distinct().select(
        "ticker", F.explode(F.array(*map(F.lit, seq.all_patterns([3])))).alias("pattern"))
    for half in counts:
        rows = rows.join(half, ["ticker", "pattern"], "left")
    rows = rows.na.fill(0).select("ticker", "pattern", "first_count", "second_count", *[
        F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_up") / F.col(f"{name}_count")).otherwise(0.0).alias(f"{name}_probability")
        for name in ("first", "second")])
    return rows.withColumn("change", F.col("second_probability") - F.col("first_probability"))


def strategy_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest loss of each strategy from an earlier peak, and the days of that peak and trough."""
    curves = signal_strategy_equity(spark, tables_dir).unionByName(
        buy_and_hold_equity(spark, tables_dir).withColumn("strategy", F.lit("hold")))
    near = 1e-9  # equities and losses this close are equal
    whole = Window.partitionBy("ticker", "strategy")
    top = F.max("equity").over(whole.orderBy("trade_date"))
    day = F.col("trade_date")
    falls = curves.withColumn("fall", 1 - F.col("equity") / top).withColumn("max_drawdown", F.max("fall").over(whole))
    falls = falls.withColumn("trough_date", F.min(F.when(F.col("fall") >= F.col("max_drawdown") - near, day)).over(whole))
    until = falls.where(day <= F.col("trough_date")).withColumn("top", F.max("equity").over(whole))
    return until.groupBy("ticker", "strategy", "max_drawdown", "trough_date").agg(
        F.min(F.when(F.col("equity") >= F.col("top") * (1 - near), day)).alias("peak_date")
    ).select("ticker", "strategy", "max_drawdown", "peak_date", "trough_date")


def walk_forward_direction_backtest(spark: SparkSession, tables_dir: str, years=(2017, 2018, 2019, 2020)) -> DataFrame:
    """Accuracy and growth of each pattern width in each year, with patterns counted in earlier years only."""
    raw = read_feed(spark, tables_dir, "daily_returns")
    parts = []
    for year in years:
        series = seq.label_series(raw.where(F.col("year") <= year), train_before_year=year)
        known = series.where(F.col("split") == "train").select("ticker").distinct()
        parts.append(seq.predict_directions(series, fit_split="train", shift=False).join(known, "ticker", "left_semi").withColumn(
            "year", F.lit(year)))
    days = functools.reduce(DataFrame.unionByName, parts)
    ret = F.col("daily_return")
    growth = F.when(ret.isNull() | F.isnan(ret), 1.0).otherwise(1 + ret)
    rows = days.select("ticker", "year", "direction", growth.alias("growth"), F.explode(F.array(*[
        F.struct(F.lit(w).alias("width"), F.col(f"w{w}").alias("predicted")) for w in seq.WIDTHS])).alias("_p"))
    right = F.count_if(F.col("_p.predicted") == F.col("direction"))
    return rows.groupBy("ticker", "year", F.col("_p.width").alias("width")).agg(
        F.count(F.lit(1)).alias("days"), right.alias("correct"), (right / F.count(F.lit(1)) * 100).alias("accuracy"),
        F.product(F.when(F.col("_p.predicted") == seq.UP, F.col("growth")).otherwise(1.0)).alias("strategy_growth"),
        F.product("growth").alias("hold_growth"),
    )


def next_day_direction_signals(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2020, 12, 31),
                               out_dir: str | None = None) -> DataFrame:
    """Each ticker's predicted direction for the trading day after its last one up to ``as_of``.

    ``out_dir`` keeps the signals of every day in one table; another run for
    the same day replaces that day's. The ensemble says up when the widths 2
    and 3 both do.
    """
    out_dir = out_dir or new_run_dir(spark, "direction-signals")
    signals = seq.next_directions(_series(spark, tables_dir).where(F.col("trade_date") <= F.lit(as_of)))
    # '-' sorts after '+', and with fewer than three days there is no vote.
    signals = signals.withColumn("ensemble", F.when(F.col("w3").isNotNull(), F.greatest("w2", "w3")))
    dated = signals.withColumn("as_of", F.lit(as_of))
    dated.write.partitionBy("as_of").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out_dir)
    return spark.read.schema(dated.schema).parquet(out_dir).where(F.col("as_of") == F.lit(as_of)).drop("as_of")
