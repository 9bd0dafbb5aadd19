"""DuckDB SQL stating what the feed-monitoring jobs return, for tests."""

from tessera.plans.warehouse_sql import ISO_DATE_SQL, US_DATE_SQL, WAREHOUSE_CTES_SQL

DUPLICATE_PERMIT_REPORT_SQL = """
WITH cur AS (
  SELECT p.* FROM permit_applications p
  JOIN (SELECT permit_number, max(exported_at) AS m FROM permit_applications GROUP BY permit_number) l
    ON p.permit_number = l.permit_number AND p.exported_at = l.m
)
SELECT permit_number, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cur c2 WHERE c2.permit_number = c.permit_number))::BIGINT AS distinct_rows,
       count(DISTINCT contractor_name)::BIGINT AS distinct_contractors
FROM cur c GROUP BY permit_number HAVING count(*) > 1
"""

OWNER_NAME_MATCH_RATE_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
apps AS (
  SELECT application_number, applicant FROM (
    SELECT *, row_number() OVER (PARTITION BY application_number ORDER BY application_name NULLS LAST,
        applicant NULLS LAST, address NULLS LAST, parcel_name NULLS LAST, commissioner_district NULLS LAST,
        mainstreet_district NULLS LAST, application_description NULLS LAST, neighborhood NULLS LAST,
        application_status NULLS LAST, application_date NULLS LAST, approval_date NULLS LAST,
        last_action_date NULLS LAST) AS r FROM sl) WHERE r = 1
)
SELECT count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE applicant IN (SELECT property_owner_name FROM sp WHERE property_owner_name IS NOT NULL))::BIGINT AS exact_matches,
       count(*) FILTER (WHERE upper(trim(applicant)) IN (SELECT upper(trim(property_owner_name)) FROM sp WHERE property_owner_name IS NOT NULL))::BIGINT AS normalized_matches
FROM apps
"""

PERMIT_TURNAROUND_BY_TYPE_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
days AS (SELECT permit_number, min(issue_permit_date - processed_date) AS d FROM sp GROUP BY permit_number)
SELECT f.application_type AS app_type, f.plan_review_type, count(*)::BIGINT AS permits,
       count(d.d)::BIGINT AS issued, avg(d.d) AS mean_days,
       quantile_cont(d.d, 0.5) AS median_days, quantile_cont(d.d, 0.9) AS p90_days
FROM fact f JOIN days d ON d.permit_number = f.permit_number
GROUP BY f.application_type, f.plan_review_type
"""

MONTHLY_PERMIT_COST_BY_NEIGHBORHOOD_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
months AS (SELECT permit_number, strftime(min(processed_date), '%Y-%m') AS ym FROM sp GROUP BY permit_number)
SELECT f.neighborhood, m.ym AS year_month, count(*)::BIGINT AS permits, count(f.estimated_cost)::BIGINT AS costed,
       sum(f.estimated_cost) AS total_cost
FROM fact f JOIN months m ON m.permit_number = f.permit_number
GROUP BY f.neighborhood, m.ym
"""


def _bad_optional_iso(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '' AND {ISO_DATE_SQL.format(c=c)} IS NULL)"


PERMIT_FEED_QUARANTINE_SQL = f"""
SELECT 'permit' AS feed, permit_number AS record_number, exported_at,
       CASE WHEN {US_DATE_SQL.format(c='processed_date')} IS NULL THEN 'bad_processed_date'
            WHEN issue_permit_date IS NOT NULL AND trim(issue_permit_date) <> ''
                 AND {US_DATE_SQL.format(c='issue_permit_date')} IS NULL THEN 'bad_issue_date'
            WHEN estimated_cost < 0 THEN 'negative_cost' END AS reason
FROM permit_applications
WHERE {US_DATE_SQL.format(c='processed_date')} IS NULL
   OR (issue_permit_date IS NOT NULL AND trim(issue_permit_date) <> '' AND {US_DATE_SQL.format(c='issue_permit_date')} IS NULL)
   OR estimated_cost < 0
UNION ALL
SELECT 'planning', application_number, exported_at,
       CASE WHEN {ISO_DATE_SQL.format(c='application_date')} IS NULL THEN 'bad_application_date'
            WHEN {_bad_optional_iso('approval_date')} THEN 'bad_approval_date'
            WHEN {_bad_optional_iso('last_action_date')} THEN 'bad_last_action_date' END
FROM planning_applications
WHERE {ISO_DATE_SQL.format(c='application_date')} IS NULL OR {_bad_optional_iso('approval_date')}
   OR {_bad_optional_iso('last_action_date')}
"""

PERMIT_CURRENT_STATE_MERGE_SQL = """
SELECT permit_number, application_type, plan_review_type, application_status, permit_address, parcel_number,
       property_owner_name, contractor_name, contractor_address, processed_date, issue_permit_date,
       estimated_cost, exported_at
FROM (SELECT DISTINCT p.* FROM permit_applications p
      JOIN (SELECT permit_number, max(exported_at) AS m FROM permit_applications GROUP BY permit_number) l
        ON p.permit_number = l.permit_number AND p.exported_at = l.m)
"""

PLANNING_CURRENT_STATE_MERGE_SQL = """
SELECT application_number, applicant, address, parcel_id, neighborhood, application_status, application_date,
       approval_date, last_action_date, exported_at
FROM (SELECT DISTINCT p.* FROM planning_applications p
      JOIN (SELECT application_number, max(exported_at) AS m FROM planning_applications GROUP BY application_number) l
        ON p.application_number = l.application_number AND p.exported_at = l.m)
"""

PERMIT_EXPORT_DAILY_VOLUME_SQL = """
WITH firsts AS (SELECT permit_number, CAST(min(exported_at) AS DATE) AS d FROM permit_applications GROUP BY permit_number),
new_per_day AS (SELECT d, count(*) AS n FROM firsts GROUP BY d),
per_day AS (
  SELECT CAST(exported_at AS DATE) AS export_date, count(*)::BIGINT AS row_count,
         count(DISTINCT permit_number)::BIGINT AS distinct_permits
  FROM permit_applications GROUP BY CAST(exported_at AS DATE)
)
SELECT p.export_date, p.row_count, p.distinct_permits, coalesce(n.n, 0)::BIGINT AS new_permits
FROM per_day p LEFT JOIN new_per_day n ON n.d = p.export_date
"""

PLANNING_APPROVAL_TURNAROUND_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
apps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY application_number ORDER BY application_name NULLS LAST,
        applicant NULLS LAST, address NULLS LAST, parcel_name NULLS LAST, commissioner_district NULLS LAST,
        mainstreet_district NULLS LAST, application_description NULLS LAST, neighborhood NULLS LAST,
        application_status NULLS LAST, application_date NULLS LAST, approval_date NULLS LAST,
        last_action_date NULLS LAST) AS r FROM sl) WHERE r = 1
),
per AS (
  SELECT regexp_extract(application_number, '^([A-Za-z]+)', 1) AS application_type,
         (approval_date - application_date)::INTEGER AS days FROM apps
)
SELECT application_type, count(*)::BIGINT AS applications, count(days)::BIGINT AS approved,
       avg(days) AS mean_days, quantile_cont(days::DOUBLE, 0.5) AS median_days,
       quantile_cont(days::DOUBLE, 0.9) AS p90_days
FROM per GROUP BY application_type
"""
