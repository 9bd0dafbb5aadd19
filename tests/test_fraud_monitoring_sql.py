"""Fraud-study, monitoring and streaming jobs against SQL statements of what they return."""

import pytest

from tessera.plans import fraud, monitoring
from tessera.plans import fraud_sql as fsql
from tessera.plans import monitoring_sql as msql
from tessera.streaming import current_state, export_volume
from tests.helpers import assert_same_rows, duck

CASES = [
    (fraud.class_balance, fsql.CLASS_BALANCE_SQL),
    (fraud.transaction_null_counts, fsql.TRANSACTION_NULL_COUNTS_SQL),
    (fraud.transaction_feature_profile, fsql.TRANSACTION_FEATURE_PROFILE_SQL),
    (fraud.class_feature_moments, fsql.CLASS_FEATURE_MOMENTS_SQL),
    (fraud.feature_correlation_matrix, fsql.FEATURE_CORRELATION_MATRIX_SQL),
    (fraud.standardize_features, fsql.STANDARDIZE_FEATURES_SQL),
    (fraud.stratified_train_test_split, fsql.STRATIFIED_TRAIN_TEST_SPLIT_SQL),
    (monitoring.duplicate_permit_report, msql.DUPLICATE_PERMIT_REPORT_SQL),
    (monitoring.owner_name_match_rate, msql.OWNER_NAME_MATCH_RATE_SQL),
    (monitoring.permit_turnaround_by_type, msql.PERMIT_TURNAROUND_BY_TYPE_SQL),
    (monitoring.monthly_permit_cost_by_neighborhood, msql.MONTHLY_PERMIT_COST_BY_NEIGHBORHOOD_SQL),
    (monitoring.permit_feed_quarantine, msql.PERMIT_FEED_QUARANTINE_SQL),
    (current_state.permit_current_state_merge, msql.PERMIT_CURRENT_STATE_MERGE_SQL),
    (current_state.planning_current_state_merge, msql.PLANNING_CURRENT_STATE_MERGE_SQL),
    (export_volume.permit_export_daily_volume, msql.PERMIT_EXPORT_DAILY_VOLUME_SQL),
    (monitoring.planning_approval_turnaround, msql.PLANNING_APPROVAL_TURNAROUND_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, statement))
