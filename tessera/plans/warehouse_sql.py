"""DuckDB SQL stating what the warehouse jobs return, for tests.

The views are named like the feeds. Surrogate ids are not fixed, so these
statements cover staging and the reports, whose outputs carry no ids. The
shared pieces below are the staging rules, the location lookup by address
and the one-row-per-permit choice of the permit fact.
"""

US_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_strptime({c}, '%m/%d/%Y')::DATE END"
)
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)

STAGED_PERMITS_SQL = f"""
SELECT p.permit_number, p.application_type, p.plan_review_type, p.project_name, p.permit_address,
       p.parcel_number, p.parcel_owner_name, p.property_owner_name, p.square_footage, p.neighborhood,
       p.contractor_name, p.contractor, p.contractor_address, p.commissioner_district,
       p.mainstreet_district, p.estimated_cost, p.application_status,
       {US_DATE_SQL.format(c='p.processed_date')} AS processed_date,
       {US_DATE_SQL.format(c='p.issue_permit_date')} AS issue_permit_date,
       TIMESTAMP '2024-04-10 00:00:00' AS update_timestamp
FROM permit_applications p
JOIN (SELECT permit_number, max(exported_at) AS m FROM permit_applications GROUP BY permit_number) l
  ON p.permit_number = l.permit_number AND p.exported_at = l.m
WHERE {US_DATE_SQL.format(c='p.processed_date')} >= DATE '2022-01-01'
"""

STAGED_PLANNING_SQL = f"""
SELECT p.application_number, p.application_name, p.applicant, p.address, p.parcel_id AS parcel_name,
       p.commissioner_district, p.mainstreet_district, p.application_description, p.neighborhood,
       p.application_status,
       {ISO_DATE_SQL.format(c='p.application_date')} AS application_date,
       {ISO_DATE_SQL.format(c='p.approval_date')} AS approval_date,
       {ISO_DATE_SQL.format(c='p.last_action_date')} AS last_action_date,
       TIMESTAMP '2024-04-10 00:00:00' AS update_timestamp
FROM planning_applications p
JOIN (SELECT application_number, max(exported_at) AS m FROM planning_applications GROUP BY application_number) l
  ON p.application_number = l.application_number AND p.exported_at = l.m
WHERE {ISO_DATE_SQL.format(c='p.application_date')} >= DATE '2022-01-01'
"""

_ALL_PERMIT_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in [
        "application_type", "plan_review_type", "project_name", "permit_address", "parcel_number",
        "parcel_owner_name", "property_owner_name", "square_footage", "neighborhood", "contractor_name",
        "contractor", "contractor_address", "commissioner_district", "mainstreet_district",
        "estimated_cost", "application_status", "processed_date", "issue_permit_date", "update_timestamp",
    ]
)

# Staged permits, the location of each address, and the permit fact's chosen row.
WAREHOUSE_CTES_SQL = f"""
sp AS ({STAGED_PERMITS_SQL}),
sl AS ({STAGED_PLANNING_SQL}),
tuples AS (
  SELECT DISTINCT TRY_CAST(NULLIF(TRIM(commissioner_district), '') AS INTEGER) AS cd,
         mainstreet_district AS md, neighborhood AS nb, parcel_number, permit_address AS address
  FROM sp
),
loc AS (
  SELECT cd, md, nb, parcel_number, address FROM (
    SELECT *, row_number() OVER (PARTITION BY parcel_number, address
                                 ORDER BY cd NULLS LAST, md NULLS LAST, nb NULLS LAST) AS r
    FROM tuples WHERE parcel_number IS NOT NULL AND address IS NOT NULL) WHERE r = 1
  UNION ALL
  SELECT cd, md, nb, parcel_number, address FROM tuples WHERE parcel_number IS NULL OR address IS NULL
),
loc_by_address AS (
  SELECT address, nb FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY parcel_number NULLS LAST, cd NULLS LAST,
                                 md NULLS LAST, nb NULLS LAST) AS r
    FROM loc WHERE address IS NOT NULL) WHERE r = 1
),
fact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_number ORDER BY {_ALL_PERMIT_ORDER}) AS r FROM sp
  ) WHERE r = 1
)
"""


def _ranking(types: str, count_col: str) -> str:
    return f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT l.nb AS neighborhood, count(*)::BIGINT AS {count_col},
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS neighborhood_rank
FROM sp b
JOIN fact f ON f.permit_number = b.permit_number
JOIN loc_by_address l ON l.address = f.permit_address
WHERE f.plan_review_type IN ({types})
  AND b.processed_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY l.nb
"""


COMMERCIAL_NEIGHBORHOOD_RANKING_SQL = _ranking("'Commercial'", "total_commercial_applications")
RESIDENTIAL_NEIGHBORHOOD_RANKING_SQL = _ranking(
    "'Residential 1/2', 'Residential 3 or more'", "total_residential_applications"
)

TOP_CONTRACTOR_TYPES_BY_REVIEW_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
named AS (
  SELECT DISTINCT contractor_name FROM sp
  WHERE application_status IS NOT NULL AND application_status <> 'Closed' AND contractor_name IS NOT NULL
),
dominant AS (
  SELECT contractor_name, application_type FROM (
    SELECT contractor_name, application_type,
           row_number() OVER (PARTITION BY contractor_name
                              ORDER BY count(*) DESC, application_type ASC NULLS LAST) AS r
    FROM sp WHERE contractor_name IS NOT NULL GROUP BY contractor_name, application_type) WHERE r = 1
),
typed AS (
  SELECT n.contractor_name,
         CASE d.application_type WHEN 'Building Permit' THEN 'General' WHEN 'Mechanical Permit' THEN 'Mechanical'
              WHEN 'Fire Permit' THEN 'Fire' WHEN 'Demolition Permit' THEN 'Demolition'
              ELSE d.application_type END AS contractor_type
  FROM named n JOIN dominant d ON d.contractor_name = n.contractor_name
),
counts AS (
  SELECT t.contractor_type, f.plan_review_type, count(*)::BIGINT AS total_hires
  FROM sp b JOIN fact f ON f.permit_number = b.permit_number
  JOIN typed t ON t.contractor_name = f.contractor_name
  WHERE b.processed_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    AND f.plan_review_type IN ('Commercial', 'Residential 1/2', 'Residential 3 or more')
  GROUP BY t.contractor_type, f.plan_review_type
)
SELECT * FROM (
  SELECT contractor_type, plan_review_type, total_hires,
         (rank() OVER (PARTITION BY plan_review_type ORDER BY total_hires DESC))::INTEGER AS rank
  FROM counts) WHERE rank <= 10
"""

_MONTH_CASE = (
    "CASE upper(trim(month)) WHEN 'JANUARY' THEN 1 WHEN 'FEBRUARY' THEN 2 WHEN 'MARCH' THEN 3 "
    "WHEN 'APRIL' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUNE' THEN 6 WHEN 'JULY' THEN 7 WHEN 'AUGUST' THEN 8 "
    "WHEN 'SEPTEMBER' THEN 9 WHEN 'OCTOBER' THEN 10 WHEN 'NOVEMBER' THEN 11 WHEN 'DECEMBER' THEN 12 END"
)


def _pinned(table: str, cols: str) -> str:
    return f"""
SELECT * FROM (
  SELECT make_date(year, m, 1) AS d, {cols}
  FROM (SELECT *, {_MONTH_CASE} AS m FROM {table}) WHERE m IS NOT NULL)
WHERE d BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
"""


def _housing_vs(grain_day: bool) -> str:
    if grain_day:
        permits = "(SELECT count(*) FROM sp WHERE sp.processed_date = h.d)"
        planning = "(SELECT count(*) FROM sl WHERE sl.application_date = h.d)"
    else:
        permits = "(SELECT count(*) FROM sp WHERE date_trunc('month', sp.processed_date) = h.d)"
        planning = "(SELECT count(*) FROM sl WHERE date_trunc('month', sl.application_date) = h.d)"
    return f"""
WITH {WAREHOUSE_CTES_SQL},
h AS ({_pinned('housing_monthly', 'homes_for_sale, median_sale_price, num_homes_sold')})
SELECT strftime(h.d, '%Y-%m') AS year_month, h.median_sale_price, h.num_homes_sold, h.homes_for_sale,
       {permits}::BIGINT AS total_permits, {planning}::BIGINT AS total_planning_permits
FROM h WHERE h.d BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
"""


HOUSING_VS_DEVELOPMENT_MONTHLY_SQL = _housing_vs(True)
HOUSING_VS_DEVELOPMENT_MONTH_GRAIN_SQL = _housing_vs(False)

WORKFORCE_VS_DEVELOPMENT_MONTHLY_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
days AS (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT d, sum(c) AS c FROM (
    SELECT b.processed_date AS d, count(*) AS c FROM sp b JOIN fact f ON f.permit_number = b.permit_number
    WHERE f.plan_review_type = 'Commercial' AND b.processed_date IS NOT NULL GROUP BY b.processed_date
    UNION ALL
    SELECT application_date, count(*) FROM sl GROUP BY application_date) GROUP BY d
),
w AS ({_pinned('workforce_monthly', 'total_workforce')})
SELECT strftime(days.d, '%Y-%m') AS year_month, sum(daily.c)::BIGINT AS total_commercial_apps,
       sum(w.total_workforce)::BIGINT AS total_workforce
FROM days LEFT JOIN w ON w.d = days.d LEFT JOIN daily ON daily.d = days.d
GROUP BY strftime(days.d, '%Y-%m')
"""

DAILY_DEVELOPMENT_COUNTS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
days AS (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT (days.d - DATE '2019-01-01' + 1)::BIGINT AS date_id, days.d AS full_date,
       (SELECT count(*) FROM sp WHERE sp.processed_date = days.d)::BIGINT AS total_permits,
       (SELECT count(*) FROM sl WHERE sl.application_date = days.d)::BIGINT AS total_planning_permits
FROM days
"""

STAGE_PERMIT_FEED_SQL = STAGED_PERMITS_SQL
STAGE_PLANNING_FEED_SQL = STAGED_PLANNING_SQL

STAGE_MONTHLY_FEEDS_SQL = """
SELECT 'housing' AS feed, year, month, homes_for_sale, median_sale_price, num_homes_sold,
       CAST(NULL AS INTEGER) AS total_workforce FROM housing_monthly
UNION ALL
SELECT 'workforce', year, month, NULL, NULL, NULL, total_workforce FROM workforce_monthly
"""

PERMITS_BY_TURNAROUND_SQL = f"""
SELECT permit_number, processed_date, issue_permit_date AS issue_date,
       (issue_permit_date - processed_date)::INTEGER AS permit_days_to_issue
FROM ({STAGED_PERMITS_SQL})
"""

RESOLVED_PERMIT_FACTS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
owners AS (
  SELECT property_owner_name AS o, permit_address AS a, parcel_number AS p FROM sp
  UNION ALL SELECT applicant, address, parcel_name FROM sl
),
by_key AS (
  SELECT k, o FROM (
    SELECT upper(trim(o)) AS k, o,
           row_number() OVER (PARTITION BY upper(trim(o)) ORDER BY a NULLS LAST, p NULLS LAST, o) AS r
    FROM owners WHERE o IS NOT NULL) WHERE r = 1
)
SELECT f.permit_number, b.o AS applicant_name, f.plan_review_type, f.application_status AS permit_status
FROM fact f JOIN by_key b ON b.k = upper(trim(f.property_owner_name))
"""

# Applicant dimension rows without ids: permit keys first, then planning keys absent from them.
_APPLICANT_ROWS_SQL = """
pk AS (
  SELECT property_owner_name AS o, permit_address AS a, parcel_number AS p FROM sp
  WHERE property_owner_name IS NOT NULL AND permit_address IS NOT NULL AND parcel_number IS NOT NULL
  GROUP BY 1, 2, 3
),
plan_counts AS (
  SELECT applicant AS o, address AS a, count(*) AS n FROM sl
  WHERE applicant IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2
),
applicants AS (
  SELECT o, a, p, CAST(NULL AS BIGINT) AS n FROM pk
  UNION ALL
  SELECT property_owner_name, permit_address, parcel_number, NULL FROM sp
  WHERE property_owner_name IS NULL OR permit_address IS NULL OR parcel_number IS NULL
  UNION ALL
  SELECT k.o, k.a, k.p, coalesce(c.n, 0) FROM (
    SELECT DISTINCT applicant AS o, address AS a, parcel_name AS p FROM sl
    WHERE applicant IS NOT NULL AND address IS NOT NULL AND parcel_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM pk WHERE pk.o = sl.applicant AND pk.a = sl.address AND pk.p = sl.parcel_name)
  ) k LEFT JOIN plan_counts c ON c.o = k.o AND c.a = k.a
  UNION ALL
  SELECT l.applicant, l.address, l.parcel_name, coalesce(c.n, 0) FROM sl l
  LEFT JOIN plan_counts c ON c.o = l.applicant AND c.a = l.address
  WHERE l.applicant IS NULL OR l.address IS NULL OR l.parcel_name IS NULL
)
"""

TOP_PLANNING_APPLICANTS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}, {_APPLICANT_ROWS_SQL}
SELECT (row_number() OVER (ORDER BY n DESC NULLS LAST, o ASC NULLS LAST, a ASC NULLS LAST, p ASC NULLS LAST))::INTEGER AS position,
       o AS property_owner_name, a AS applicant_address, p AS parcel_number, n AS curr_plan_permits
FROM applicants
ORDER BY n DESC NULLS LAST, o ASC NULLS LAST, a ASC NULLS LAST, p ASC NULLS LAST
LIMIT 10
"""

PROPAGATE_OWNER_NAME_CHANGES_SQL = f"""
WITH resolved AS ({RESOLVED_PERMIT_FACTS_SQL}),
{WAREHOUSE_CTES_SQL}
SELECT f.permit_number, upper(trim(r.applicant_name)) AS applicant_name
FROM fact f LEFT JOIN resolved r ON r.permit_number = f.permit_number
"""

CLASSIFY_CONTRACTOR_TYPES_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
dim AS (
  SELECT contractor_name AS contractor_co, contractor_address, count(*)::BIGINT AS curr_permits FROM sp
  WHERE application_status IS NOT NULL AND application_status <> 'Closed'
  GROUP BY contractor_name, contractor_address
),
dominant AS (
  SELECT contractor_name, application_type FROM (
    SELECT contractor_name, application_type,
           row_number() OVER (PARTITION BY contractor_name
                              ORDER BY count(*) DESC, application_type ASC NULLS LAST) AS r
    FROM sp WHERE contractor_name IS NOT NULL GROUP BY contractor_name, application_type) WHERE r = 1
)
SELECT d.contractor_co, d.contractor_address,
       CASE WHEN m.contractor_name IS NULL THEN 'Default Type'
            WHEN m.application_type = 'Building Permit' THEN 'General'
            WHEN m.application_type = 'Mechanical Permit' THEN 'Mechanical'
            WHEN m.application_type = 'Fire Permit' THEN 'Fire'
            WHEN m.application_type = 'Demolition Permit' THEN 'Demolition'
            ELSE m.application_type END AS contractor_type,
       d.curr_permits, true AS is_active
FROM dim d LEFT JOIN dominant m ON m.contractor_name = d.contractor_co
"""
