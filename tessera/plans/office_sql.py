"""DuckDB SQL stating what the permit-office views return, for tests."""

from tessera.plans.warehouse_sql import STAGED_PERMITS_SQL, STAGED_PLANNING_SQL

PERMIT_BACKLOG_BY_STATUS_SQL = f"""
WITH sp AS ({STAGED_PERMITS_SQL}),
one AS (SELECT DISTINCT ON (permit_number) application_status AS s, processed_date AS d FROM sp
        ORDER BY permit_number, application_status, processed_date)
SELECT s AS application_status, strftime(d, '%Y-%m') AS year_month, count(*) AS permits,
       avg(DATE '2024-04-10' - d) AS mean_age_days, max(DATE '2024-04-10' - d) AS oldest_age_days
FROM one WHERE s <> 'Closed' GROUP BY ALL
"""

PLANNING_TO_PERMIT_LAG_SQL = f"""
WITH sp AS ({STAGED_PERMITS_SQL}), sl AS ({STAGED_PLANNING_SQL}),
parcels AS (SELECT parcel_name AS p, min(approval_date) AS a, min(neighborhood) AS neighborhood FROM sl
            WHERE parcel_name IS NOT NULL GROUP BY parcel_name HAVING min(approval_date) IS NOT NULL),
lags AS (SELECT neighborhood, (SELECT min(processed_date) FROM sp WHERE parcel_number = p AND processed_date >= a) - a AS lag FROM parcels)
SELECT neighborhood, count(*) AS approved_parcels, count(lag) AS permitted_parcels, avg(lag) AS mean_days,
       quantile_cont(lag::DOUBLE, 0.5) AS median_days, max(lag) AS max_days
FROM lags GROUP BY neighborhood
"""

PERMIT_STATUS_TRANSITIONS_SQL = """
WITH shown AS (SELECT permit_number AS p, exported_at AS t, min(application_status) AS s FROM permit_applications GROUP BY ALL),
before AS (
  SELECT p, t, s, lag(s) OVER (PARTITION BY p ORDER BY t) AS old FROM shown
),
-- The old status began at the permit's last change before this one, or at its first export.
changes AS (
  SELECT b.p, b.old, b.s, b.t::DATE - (SELECT max(o.t) FROM before o WHERE o.p = b.p AND o.t < b.t AND (o.old IS NULL OR o.old <> o.s))::DATE AS days
  FROM before b WHERE b.old <> b.s
)
SELECT old AS from_status, s AS to_status, count(*) AS changes, count(DISTINCT p) AS permits, avg(days) AS mean_days, max(days) AS max_days
FROM changes GROUP BY old, s
"""

OWNER_NAME_SPELLINGS_SQL = f"""
WITH names AS (SELECT property_owner_name AS n FROM ({STAGED_PERMITS_SQL}) UNION ALL SELECT applicant FROM ({STAGED_PLANNING_SQL})),
uses AS (SELECT n, upper(trim(regexp_replace(n, ' +', ' ', 'g'))) AS form, count(*) AS uses FROM names WHERE trim(n, ' ') <> '' GROUP BY n)
SELECT n AS spelling, first_value(n) OVER (PARTITION BY form ORDER BY uses DESC, n) AS standard_name, uses,
       count(*) OVER (PARTITION BY form) AS spellings
FROM uses
"""

WEEKDAY_WORKLOAD_BY_QUARTER_SQL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-04-10', INTERVAL 1 DAY))::DATE AS d),
p AS (SELECT min(processed_date) AS d FROM ({STAGED_PERMITS_SQL}) GROUP BY permit_number),
a AS (SELECT min(application_date) AS d FROM ({STAGED_PLANNING_SQL}) GROUP BY application_number),
per_day AS (SELECT d, (SELECT count(*) FROM p WHERE p.d = days.d) AS np, (SELECT count(*) FROM a WHERE a.d = days.d) AS na FROM days)
SELECT year(d) || '-Q' || quarter(d) AS year_quarter, dayname(d) AS day_of_week, count(*) AS days, sum(np)::BIGINT AS permits,
       sum(na)::BIGINT AS applications, sum(np) / count(*) AS mean_permits, sum(na) / count(*) AS mean_applications
FROM per_day GROUP BY ALL
"""

PERMIT_ISSUE_CHANCES_SQL = f"""
WITH one AS (SELECT DISTINCT ON (permit_number) * FROM ({STAGED_PERMITS_SQL})
             ORDER BY permit_number, processed_date, issue_permit_date, application_type, plan_review_type)
SELECT application_type, plan_review_type, days, count(*) AS permits,
       count(*) FILTER (WHERE issue_permit_date <= processed_date + days) AS issued, issued / permits AS chance
FROM one, (SELECT unnest([7, 30, 60, 90, 180, 365]) AS days) WHERE processed_date + days <= DATE '2024-04-10'
GROUP BY ALL
"""

APPLICANT_CURRENT_COUNTS_SQL = f"""
WITH sp AS ({STAGED_PERMITS_SQL}), sl AS ({STAGED_PLANNING_SQL}),
who AS (SELECT property_owner_name AS n, permit_address AS a, parcel_number AS p FROM sp UNION SELECT applicant, address, parcel_name FROM sl)
SELECT n AS property_owner_name, a AS applicant_address, p AS parcel_number,
       (SELECT count(DISTINCT permit_number) FROM sp WHERE application_status <> 'Closed' AND property_owner_name IS NOT DISTINCT FROM n
        AND permit_address IS NOT DISTINCT FROM a AND parcel_number IS NOT DISTINCT FROM p) AS curr_permits,
       (SELECT count(DISTINCT application_number) FROM sl WHERE applicant = n AND address = a) AS curr_plan_permits
FROM who
"""
