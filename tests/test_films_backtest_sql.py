"""Film and direction jobs against SQL statements of what they return."""

import datetime as dt

import pytest

from tessera.plans import backtest, films
from tessera.plans import backtest_sql as bsql
from tessera.plans import films_sql as fsql
from tests.helpers import assert_same_rows, duck

CASES = [
    (films.film_score_moments, fsql.FILM_SCORE_MOMENTS_SQL),
    (films.film_score_histogram, fsql.FILM_SCORE_HISTOGRAM_SQL),
    (films.publisher_title_counts, fsql.PUBLISHER_TITLE_COUNTS_SQL),
    (films.distributor_format_crosstab, fsql.DISTRIBUTOR_FORMAT_CROSSTAB_SQL),
    (films.release_month_counts, fsql.RELEASE_MONTH_COUNTS_SQL),
    (films.game_sales_by_adaptation_status, fsql.GAME_SALES_BY_ADAPTATION_STATUS_SQL),
    (films.revenue_scatter_points, fsql.REVENUE_SCATTER_POINTS_SQL),
    (films.release_cohort_revenue, fsql.RELEASE_COHORT_REVENUE_SQL),
    (films.cohort_revenue_box_stats, fsql.COHORT_REVENUE_BOX_STATS_SQL),
    (backtest.label_return_direction, bsql.LABEL_RETURN_DIRECTION_SQL),
    (backtest.direction_prior, bsql.DIRECTION_PRIOR_SQL),
    (backtest.pattern_probability, bsql.PATTERN_PROBABILITY_SQL),
    (backtest.reversal_probabilities, bsql.REVERSAL_PROBABILITIES_SQL),
    (backtest.series_pattern_counts, bsql.SERIES_PATTERN_COUNTS_SQL),
    (backtest.buy_and_hold_equity, bsql.BUY_AND_HOLD_EQUITY_SQL),
    (backtest.predict_next_direction, bsql.PREDICT_NEXT_DIRECTION_SQL),
    (backtest.predict_next_direction_train_only, bsql.PREDICT_NEXT_DIRECTION_TRAIN_ONLY_SQL),
    (backtest.ensemble_direction_vote, bsql.ENSEMBLE_DIRECTION_VOTE_SQL),
    (backtest.score_direction_predictions, bsql.SCORE_DIRECTION_PREDICTIONS_SQL),
    (backtest.signal_strategy_equity, bsql.SIGNAL_STRATEGY_EQUITY_SQL),
    (backtest.direction_strategy_backtest, bsql.DIRECTION_STRATEGY_BACKTEST_SQL),
    (backtest.ticker_pattern_stability, bsql.TICKER_PATTERN_STABILITY_SQL),
    (backtest.strategy_drawdown, bsql.STRATEGY_DRAWDOWN_SQL),
    (backtest.walk_forward_direction_backtest, bsql.WALK_FORWARD_DIRECTION_BACKTEST_SQL),
    (films.film_game_sales_match, fsql.FILM_GAME_SALES_MATCH_SQL),
    (backtest.next_day_direction_signals, bsql.NEXT_DAY_DIRECTION_SIGNALS_SQL),
    (films.adaptation_rate_by_sales, fsql.ADAPTATION_RATE_BY_SALES_SQL),
    (films.score_revenue_correlation, fsql.SCORE_REVENUE_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, statement))


def test_signals_of_each_day_stay(spark, odd_dir, tmp_path):
    def run(day):
        return sorted(map(str, backtest.next_day_direction_signals(spark, odd_dir, day, str(tmp_path / "signals")).collect()))

    early, late = dt.date(2016, 1, 6), dt.date(2019, 6, 28)
    first = run(early)
    assert first and run(late) != first and run(early) == first
    kept = spark.read.parquet(str(tmp_path / "signals")).groupBy("as_of").count().collect()
    assert {r.as_of for r in kept} == {early, late}
    assert {r["count"] for r in kept if r.as_of == early} == {len(first)}
