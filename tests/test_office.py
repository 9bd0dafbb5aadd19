"""Permit-office views against SQL statements and the laws of versioned histories."""

import datetime as dt

import pytest

from tessera.plans import office
from tessera.plans import office_sql as osql
from tests.helpers import assert_same_rows, duck

CASES = [
    (office.permit_backlog_by_status, osql.PERMIT_BACKLOG_BY_STATUS_SQL),
    (office.planning_to_permit_lag, osql.PLANNING_TO_PERMIT_LAG_SQL),
    (office.permit_status_transitions, osql.PERMIT_STATUS_TRANSITIONS_SQL),
    (office.owner_name_spellings, osql.OWNER_NAME_SPELLINGS_SQL),
    (office.weekday_workload_by_quarter, osql.WEEKDAY_WORKLOAD_BY_QUARTER_SQL),
    (office.permit_issue_chances, osql.PERMIT_ISSUE_CHANCES_SQL),
    (office.applicant_current_counts, osql.APPLICANT_CURRENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, statement))
