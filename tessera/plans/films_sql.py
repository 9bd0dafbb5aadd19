"""DuckDB SQL stating what the deterministic film and game jobs return, for tests."""

from tessera.plans.warehouse_sql import ISO_DATE_SQL, US_DATE_SQL

FILM_SCORE_MOMENTS_SQL = """
SELECT measure, count(v)::BIGINT AS films, round_even(avg(v), 2) AS mean, round_even(stddev_samp(v), 2) AS std,
       CASE WHEN measure = 'wwbo' THEN '$' || printf('%.2f', avg(v)) ELSE printf('%.2f', avg(v)) END AS mean_text
FROM (
  SELECT 'rotten_tomatoes' AS measure, rotten_tomatoes AS v FROM game_films
  UNION ALL SELECT 'metacritic', metacritic FROM game_films
  UNION ALL SELECT 'wwbo', wwbo FROM game_films
) WHERE v IS NOT NULL GROUP BY measure
"""

FILM_SCORE_HISTOGRAM_SQL = """
WITH bins AS (SELECT b::INTEGER AS bin, ((b - 1) * 10)::DOUBLE AS lower, (b * 10)::DOUBLE AS upper FROM range(1, 11) t(b)),
hits AS (
  SELECT greatest(ceil(rotten_tomatoes / 10.0), 1)::INTEGER AS bin, count(*) AS n FROM game_films
  WHERE rotten_tomatoes BETWEEN 0 AND 100 GROUP BY 1
)
SELECT bins.bin, bins.lower, bins.upper, coalesce(hits.n, 0)::BIGINT AS films
FROM bins LEFT JOIN hits ON hits.bin = bins.bin
"""

PUBLISHER_TITLE_COUNTS_SQL = """
SELECT game_pub, sum(f)::BIGINT AS films, sum(g)::BIGINT AS games FROM (
  SELECT game_pub, 1 AS f, 0 AS g FROM game_films
  UNION ALL SELECT game_pub, 0, 1 FROM best_selling_games
) WHERE game_pub IS NOT NULL GROUP BY game_pub
"""

DISTRIBUTOR_FORMAT_CROSSTAB_SQL = """
SELECT distributor, format, count(*)::BIGINT AS projects FROM game_adaptations GROUP BY distributor, format
"""

RELEASE_MONTH_COUNTS_SQL = """
WITH months AS (
  SELECT * FROM (VALUES (1, 'January'), (2, 'February'), (3, 'March'), (4, 'April'), (5, 'May'), (6, 'June'),
                        (7, 'July'), (8, 'August'), (9, 'September'), (10, 'October'), (11, 'November'),
                        (12, 'December')) t(month_number, month_name)
),
sources AS (SELECT * FROM (VALUES ('films'), ('games')) s(source)),
titles AS (
  SELECT 'films' AS source, rel_month FROM game_films UNION ALL SELECT 'games', rel_month FROM best_selling_games
)
SELECT s.source, m.month_number, m.month_name,
       (SELECT count(*) FROM titles t WHERE t.source = s.source AND t.rel_month = m.month_name)::BIGINT AS titles
FROM sources s, months m
"""

GAME_SALES_BY_ADAPTATION_STATUS_SQL = """
WITH per AS (SELECT title, movie, sum(sales)::BIGINT AS sales FROM best_selling_games GROUP BY title, movie),
tot AS (SELECT title, sum(sales)::BIGINT AS title_total FROM per GROUP BY title),
ranked AS (SELECT title, title_total, (rank() OVER (ORDER BY title_total))::INTEGER AS title_order FROM tot)
SELECT per.title, per.movie, per.sales, ranked.title_total, ranked.title_order
FROM per JOIN ranked ON ranked.title = per.title
"""

REVENUE_SCATTER_POINTS_SQL = """
SELECT title, CAST(rel_date AS DATE) AS rel_date, wwbo, rotten_tomatoes, distributor, wwbo * 3e-7 AS marker_size
FROM game_films WHERE wwbo IS NOT NULL
"""

_COHORTS_SQL = """
dates AS (SELECT CAST(rel_date AS DATE) AS d FROM game_films),
n AS (SELECT count(*) AS n FROM dates),
cuts AS (
  SELECT 1 AS cohort, 1 AS s, round(10 * n / 42.0)::BIGINT AS e FROM n
  UNION ALL SELECT 2, round(10 * n / 42.0)::BIGINT + 1, round(28 * n / 42.0)::BIGINT FROM n
  UNION ALL SELECT 3, round(28 * n / 42.0)::BIGINT + 1, n FROM n
),
ordered AS (SELECT d, row_number() OVER (ORDER BY d) AS pos FROM dates),
ranges AS (
  SELECT c.cohort, (SELECT d FROM ordered WHERE pos = c.s) AS a, (SELECT d FROM ordered WHERE pos = c.e) AS b
  FROM cuts c WHERE c.s <= c.e
),
members AS (
  SELECT r.cohort, f.* FROM ranges r JOIN game_films f ON CAST(f.rel_date AS DATE) BETWEEN r.a AND r.b
)
"""

RELEASE_COHORT_REVENUE_SQL = f"""
WITH {_COHORTS_SQL}
SELECT cohort::INTEGER AS cohort, count(*)::BIGINT AS films, min(CAST(rel_date AS DATE)) AS first_date,
       max(CAST(rel_date AS DATE)) AS last_date, round_even(avg(wwbo), 2) AS mean_wwbo,
       round_even(stddev_samp(wwbo), 2) AS std_wwbo
FROM members GROUP BY cohort
"""

COHORT_REVENUE_BOX_STATS_SQL = f"""
WITH {_COHORTS_SQL},
v AS (
  SELECT cohort, wwbo AS x, row_number() OVER (PARTITION BY cohort ORDER BY wwbo) AS r,
         count(*) OVER (PARTITION BY cohort) AS n
  FROM members WHERE wwbo IS NOT NULL
),
q AS (
  SELECT cohort, p, least(greatest(n * p + 0.5, 1.0), n) AS h FROM (SELECT DISTINCT cohort, n FROM v),
       (VALUES (0.25), (0.5), (0.75)) t(p)
),
qv AS (
  SELECT q.cohort, q.p,
         lo.x + (q.h - floor(q.h)) * (hi.x - lo.x) AS val
  FROM q JOIN v lo ON lo.cohort = q.cohort AND lo.r = floor(q.h)
         JOIN v hi ON hi.cohort = q.cohort AND hi.r = least(floor(q.h) + 1, lo.n)
),
quart AS (
  SELECT cohort, max(CASE WHEN p = 0.25 THEN val END) AS q1, max(CASE WHEN p = 0.5 THEN val END) AS median,
         max(CASE WHEN p = 0.75 THEN val END) AS q3 FROM qv GROUP BY cohort
)
SELECT quart.cohort::INTEGER AS cohort, q1, median, q3,
       min(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_low,
       max(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
       count(*) FILTER (WHERE x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM quart JOIN v ON v.cohort = quart.cohort GROUP BY quart.cohort, q1, median, q3
"""

_TITLE = "upper(trim(replace({t}.title, chr(160), ' '), ' '))"
FILM_GAME_SALES_MATCH_SQL = f"""
WITH games AS (
  SELECT {_TITLE.format(t='g')} AS name, count(*) AS n, sum(sales)::BIGINT AS sales, min({US_DATE_SQL.format(c='g.rel_date')}) AS first
  FROM best_selling_games g GROUP BY name
)
SELECT f.title, {ISO_DATE_SQL.format(c='f.rel_date')} AS rel_date, f.wwbo, coalesce(n, 0) AS games, sales AS game_sales,
       first AS first_game_release
FROM game_films f LEFT JOIN games ON name = {_TITLE.format(t='f')}
"""

ADAPTATION_RATE_BY_SALES_SQL = f"""
WITH t AS (
  SELECT {_TITLE.format(t='g')} AS name, sum(sales)::BIGINT AS s, bool_or(movie = 'Yes') AS f, bool_or(movie = 'Rumored') AS r
  FROM best_selling_games g GROUP BY name
),
banded AS (
  SELECT *, (1 + (10 * (rank() OVER (ORDER BY s DESC) - 1)) // (SELECT count(*) FROM t))::INTEGER AS band,
         name IN (SELECT {_TITLE.format(t='a')} FROM game_adaptations a) AS a
  FROM t
)
SELECT band, count(*) AS titles, min(s) AS least_sales, max(s) AS most_sales, count(*) FILTER (WHERE f) AS filmed,
       count(*) FILTER (WHERE r AND NOT f) AS rumored, count(*) FILTER (WHERE a) AS announced,
       filmed / titles AS filmed_share, announced / titles AS announced_share
FROM banded GROUP BY band
"""

SCORE_REVENUE_CORRELATION_SQL = f"""
WITH {_COHORTS_SQL},
grouped AS (SELECT 0 AS cohort, rotten_tomatoes, metacritic, wwbo FROM game_films
            UNION ALL SELECT cohort, rotten_tomatoes, metacritic, wwbo FROM members),
long AS (SELECT 'rotten_tomatoes' AS score, cohort, rotten_tomatoes AS x, wwbo AS y FROM grouped
         UNION ALL SELECT 'metacritic', cohort, metacritic, wwbo FROM grouped),
both_known AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY score, cohort ORDER BY x) + count(*) OVER (PARTITION BY score, cohort, x) / 2 AS rx,
         rank() OVER (PARTITION BY score, cohort ORDER BY y) + count(*) OVER (PARTITION BY score, cohort, y) / 2 AS ry
  FROM both_known
),
found AS (
  SELECT score, cohort, count(*) AS films, min(x) < max(x) AND min(y) < max(y) AS differ,
         CASE WHEN differ THEN corr(x, y) END AS pearson, CASE WHEN differ THEN corr(rx, ry) END AS spearman
  FROM ranked GROUP BY score, cohort
)
SELECT score, cohort::INTEGER AS cohort, coalesce(films, 0) AS films, pearson, spearman
FROM (SELECT DISTINCT score, cohort FROM long) LEFT JOIN found USING (score, cohort)
"""
