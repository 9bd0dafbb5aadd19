"""Physical plans: no row-at-a-time Python, and scans read only the columns a job needs."""

import pytest

from tessera.plans import backtest, films, fraud, monitoring, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    reports.commercial_neighborhood_ranking, reports.workforce_vs_development_monthly,
    backtest.predict_next_direction, backtest.series_pattern_counts, fraud.class_feature_moments,
    fraud.stratified_train_test_split, films.release_month_counts, films.replicate_sample_means,
    monitoring.duplicate_permit_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_at_a_time_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(backtest.series_pattern_counts(spark, sf0001))
    assert "daily_return" in plan and "volume" not in plan and "weekday" not in plan
    plan = _plan(films.release_month_counts(spark, sf0001))
    assert "wwbo" not in plan and "sales" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(fraud.FraudStudy(spark, sf0001).modelling_rows)
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert all(f"IsNotNull({c})" in pushed for c in fraud.FEATURES)


def test_replicate_samples_do_not_copy_the_table(spark, sf0001):
    plan = _plan(films.replicate_sample_means(spark, sf0001))
    assert "Generate" not in plan and "Expand" not in plan
