"""DuckDB SQL stating what the deterministic fraud-study jobs return, for tests."""

V_COLUMNS = [f"v{i}" for i in range(1, 29)]
PROFILE_COLUMNS = ["id", *V_COLUMNS, "amount", "class"]
CORR_COLUMNS = [*V_COLUMNS, "amount", "class"]
FEATURES = ["v4", "v11", "v2", "v19", "v27"]

TRANSACTIONS_SQL = "SELECT DISTINCT ON (id) * FROM card_transactions"

CLASS_BALANCE_SQL = f"""
SELECT class, count(*)::BIGINT AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM ({TRANSACTIONS_SQL}) GROUP BY class
"""

TRANSACTION_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c not in ("id", "class") else "")
    + ")::BIGINT AS missing FROM card_transactions"
    for c in PROFILE_COLUMNS
)

TRANSACTION_FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c})::BIGINT AS count, avg({c}) AS mean,
        CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
        quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
        max({c})::DOUBLE AS max FROM ({TRANSACTIONS_SQL})"""
    for c in PROFILE_COLUMNS
)

CLASS_FEATURE_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, 'all' AS grp, avg({c}) AS mean,
        CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std FROM ({TRANSACTIONS_SQL})
        UNION ALL
        SELECT '{c}', CAST(class AS VARCHAR), avg({c}), CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END
        FROM ({TRANSACTIONS_SQL}) GROUP BY class"""
    for c in ["id", *V_COLUMNS, "amount"]
)

FEATURE_CORRELATION_MATRIX_SQL = f"""
WITH t AS ({TRANSACTIONS_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT id, '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM t" for c in CORR_COLUMNS)}
)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0
            THEN CASE WHEN a.col = b.col THEN 1.0 ELSE corr(a.v, b.v) END END AS corr
FROM long a JOIN long b ON a.id = b.id
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY a.col, b.col
"""

_MODELLING_SQL = f"""
SELECT id, class, {", ".join(FEATURES)} FROM ({TRANSACTIONS_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH m AS ({_MODELLING_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}" for c in FEATURES)} FROM m)
SELECT id, class, {", ".join(f"(m.{c} - s.m_{c}) / s.s_{c} AS z_{c}" for c in FEATURES)} FROM m, s
"""

STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"""
WITH m AS ({_MODELLING_SQL}),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 3 / 10.0) AS BIGINT) AS t FROM m),
per AS (
  SELECT class, count(*) AS nc, (count(*) * n.t) // n.n AS base, (count(*) * n.t) % n.n AS rem, n.t
  FROM m, n GROUP BY class, n.n, n.t
),
extra AS (
  SELECT class, base, row_number() OVER (ORDER BY rem DESC, class) AS pos, t - sum(base) OVER () AS leftover
  FROM per
),
quota AS (SELECT class, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS q FROM extra),
ranked AS (
  SELECT m.id, m.class,
         row_number() OVER (PARTITION BY m.class
                            ORDER BY ('0x' || substr(md5('92:' || CAST(m.id AS VARCHAR)), 1, 13))::BIGINT, m.id) AS r
  FROM m
)
SELECT r.id, r.class, CASE WHEN r.r <= q.q THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q ON q.class = r.class
"""
