"""DuckDB SQL stating what the direction jobs return, for tests.

Label strings are built with ``string_agg`` in date order; a pattern's
non-overlapping count is ``(length(s) - length(replace(s, p, ''))) / length(p)``,
since ``replace`` works left to right without overlap.
"""

SERIES_SQL = """
SELECT ticker, CAST(trade_date AS DATE) AS trade_date, year, daily_return,
       CASE WHEN daily_return IS NOT NULL AND NOT isnan(daily_return) AND daily_return >= 0 THEN '+' ELSE '-' END AS direction,
       CASE WHEN year < 2019 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT ON (ticker, trade_date) * FROM daily_returns)
"""

LABEL_RETURN_DIRECTION_SQL = f"SELECT ticker, trade_date, daily_return, direction, split FROM ({SERIES_SQL})"

DIRECTION_PRIOR_SQL = f"""
SELECT ticker, count(*)::BIGINT AS train_days,
       count(*) FILTER (WHERE direction = '+') / count(*) AS up_share,
       count(*) FILTER (WHERE direction = '-') / count(*) AS down_share
FROM ({SERIES_SQL}) WHERE split = 'train' GROUP BY ticker
"""

TRAIN_STRINGS_SQL = f"""
SELECT ticker, string_agg(direction, '' ORDER BY trade_date) AS s FROM ({SERIES_SQL})
WHERE split = 'train' GROUP BY ticker
"""

ALL_STRINGS_SQL = f"""
SELECT ticker, string_agg(direction, '' ORDER BY trade_date) AS s FROM ({SERIES_SQL}) GROUP BY ticker
"""


def _count(s: str, p: str) -> str:
    return f"((length({s}) - length(replace({s}, {p}, ''))) // length({p}))"


PATTERN_PROBABILITY_SQL = f"""
SELECT ticker, {_count('s', "'--+'")}::BIGINT AS count_a, {_count('s', "'---'")}::BIGINT AS count_b,
       CASE WHEN {_count('s', "'--+'")} + {_count('s', "'---'")} = 0 THEN 0.0
            ELSE {_count('s', "'--+'")} / ({_count('s', "'--+'")} + {_count('s', "'---'")}) END AS probability
FROM ({TRAIN_STRINGS_SQL})
"""


def _prob(a: str, b: str) -> str:
    ca, cb = _count("s", a), _count("s", b)
    return f"CASE WHEN {ca} + {cb} = 0 THEN 0.0 ELSE {ca} / ({ca} + {cb}) END"


REVERSAL_PROBABILITIES_SQL = f"""
SELECT ticker, k::INTEGER AS k,
       {_prob("repeat('-', k) || '+'", "repeat('-', k + 1)")} AS p_up_after_downs,
       {_prob("repeat('+', k) || '-'", "repeat('+', k + 1)")} AS p_down_after_ups
FROM ({TRAIN_STRINGS_SQL}), (VALUES (1), (2), (3)) t(k)
"""

SERIES_PATTERN_COUNTS_SQL = f"""
WITH strings AS ({ALL_STRINGS_SQL}),
patterns AS (
  SELECT p FROM (
    SELECT unnest(['++', '+-', '-+', '--']) AS p
  )
  UNION ALL SELECT a.c || b.p FROM (SELECT unnest(['+', '-']) AS c) a,
       (SELECT unnest(['++', '+-', '-+', '--']) AS p) b
  UNION ALL SELECT a.c || b.c || d.p FROM (SELECT unnest(['+', '-']) AS c) a, (SELECT unnest(['+', '-']) AS c) b,
       (SELECT unnest(['++', '+-', '-+', '--']) AS p) d
  UNION ALL SELECT a.c || b.c || e.c || d.p FROM (SELECT unnest(['+', '-']) AS c) a, (SELECT unnest(['+', '-']) AS c) b,
       (SELECT unnest(['+', '-']) AS c) e, (SELECT unnest(['++', '+-', '-+', '--']) AS p) d
)
SELECT ticker, p AS pattern, {_count('s', 'p')}::BIGINT AS non_overlapping,
       (SELECT count(*) FROM range(1, length(s) - length(p) + 2) r(i) WHERE substr(s, i::INTEGER, length(p)) = p)::BIGINT AS overlapping
FROM strings, patterns
"""

BUY_AND_HOLD_EQUITY_SQL = f"""
SELECT ticker, trade_date,
       100.0 * product(f) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM (
  SELECT ticker, trade_date,
         CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY trade_date) = 1 THEN 1.0
              WHEN daily_return IS NOT NULL AND NOT isnan(daily_return) THEN 1.0 + daily_return ELSE 1.0 END AS f
  FROM ({SERIES_SQL}) WHERE split = 'test')
"""


def _predictions(fit_train_only: bool) -> str:
    counts_from = "tr.s" if fit_train_only else "al.s"
    shift = "" if fit_train_only else "LAG"
    preds = []
    for w in (2, 3, 4):
        ctx = f"CASE WHEN pos > {w} THEN substr(al.s, (pos - {w})::INTEGER, {w}) END"
        up = _count(counts_from, f"({ctx} || '+')")
        down = _count(counts_from, f"({ctx} || '-')")
        pred = f"CASE WHEN {ctx} IS NULL THEN NULL WHEN coalesce({up}, 0) > coalesce({down}, 0) THEN '+' ELSE '-' END"
        if shift:
            preds.append(f"LAG({pred}) OVER (PARTITION BY r.ticker ORDER BY r.trade_date) AS w{w}")
        else:
            preds.append(f"{pred} AS w{w}")
    return f"""
WITH series AS ({SERIES_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS pos FROM series),
al AS ({ALL_STRINGS_SQL}),
tr AS ({TRAIN_STRINGS_SQL})
SELECT r.ticker, r.trade_date, r.direction, {', '.join(preds)}
FROM pos r JOIN al ON al.ticker = r.ticker LEFT JOIN tr ON tr.ticker = r.ticker
WHERE r.split = 'test'
"""


PREDICT_NEXT_DIRECTION_SQL = _predictions(False)
PREDICT_NEXT_DIRECTION_TRAIN_ONLY_SQL = _predictions(True)

ENSEMBLE_DIRECTION_VOTE_SQL = f"""
SELECT ticker, trade_date,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY trade_date) = 1 THEN NULL
            WHEN (CASE WHEN w2 = '+' THEN 1 ELSE 0 END) + (CASE WHEN w3 = '+' THEN 1 ELSE 0 END) >= 2 THEN '+'
            ELSE '-' END AS ensemble
FROM ({PREDICT_NEXT_DIRECTION_SQL})
"""

_VOTED_SQL = f"""
SELECT p.*, e.ensemble FROM ({PREDICT_NEXT_DIRECTION_SQL}) p
JOIN ({ENSEMBLE_DIRECTION_VOTE_SQL}) e ON e.ticker = p.ticker AND e.trade_date = p.trade_date
"""

SCORE_DIRECTION_PREDICTIONS_SQL = f"""
WITH v AS ({_VOTED_SQL}),
long AS (
  SELECT ticker, direction, 'w2' AS predictor, w2 AS pred FROM v
  UNION ALL SELECT ticker, direction, 'w3', w3 FROM v
  UNION ALL SELECT ticker, direction, 'w4', w4 FROM v
  UNION ALL SELECT ticker, direction, 'ensemble', ensemble FROM v
),
c AS (
  SELECT ticker, predictor,
         count(*) FILTER (WHERE pred = '+' AND direction = '+') AS tp,
         count(*) FILTER (WHERE pred = '+' AND direction = '-') AS fp,
         count(*) FILTER (WHERE pred = '-' AND direction = '-') AS tn,
         count(*) FILTER (WHERE pred = '-' AND direction = '+') AS fn,
         count(*) AS n
  FROM long GROUP BY ticker, predictor
)
SELECT ticker, predictor, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       (tp + tn) * 100.0 / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp * 100.0 / (tp + fp) END AS precision_pos,
       CASE WHEN tn + fn > 0 THEN tn * 100.0 / (tn + fn) END AS precision_neg,
       CASE WHEN tp + fn > 0 THEN tp * 100.0 / (tp + fn) END AS tpr,
       CASE WHEN tn + fp > 0 THEN tn * 100.0 / (tn + fp) END AS tnr
FROM c
"""

SIGNAL_STRATEGY_EQUITY_SQL = f"""
WITH v AS ({_VOTED_SQL}),
r AS (SELECT ticker, trade_date, daily_return FROM ({SERIES_SQL}) WHERE split = 'test'),
long AS (
  SELECT v.ticker, v.trade_date, r.daily_return, s.strategy,
         CASE s.strategy WHEN 'w2' THEN v.w2 WHEN 'w3' THEN v.w3 WHEN 'w4' THEN v.w4 ELSE v.ensemble END AS signal
  FROM v JOIN r ON r.ticker = v.ticker AND r.trade_date = v.trade_date,
       (VALUES ('w2'), ('w3'), ('w4'), ('ensemble')) s(strategy)
)
SELECT ticker, strategy, trade_date,
       100.0 * product(f) OVER (PARTITION BY ticker, strategy ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY ticker, strategy ORDER BY trade_date) = 1 THEN 1.0
                 WHEN signal = '+' AND daily_return IS NOT NULL AND NOT isnan(daily_return) THEN 1.0 + daily_return
                 ELSE 1.0 END AS f
  FROM long)
"""

DIRECTION_STRATEGY_BACKTEST_SQL = f"""
WITH sig AS ({SIGNAL_STRATEGY_EQUITY_SQL}),
hold AS ({BUY_AND_HOLD_EQUITY_SQL}),
curves AS (
  SELECT ticker, strategy, trade_date, equity FROM sig
  UNION ALL SELECT ticker, 'hold', trade_date, equity FROM hold
),
final AS (SELECT ticker, strategy, arg_max(equity, trade_date) AS final_equity FROM curves GROUP BY ticker, strategy),
days AS (SELECT ticker, count(*)::BIGINT AS test_days FROM ({SERIES_SQL}) WHERE split = 'test' GROUP BY ticker),
acc AS (SELECT ticker, predictor AS strategy, accuracy FROM ({SCORE_DIRECTION_PREDICTIONS_SQL}))
SELECT f.ticker, f.strategy, d.test_days, f.final_equity, a.accuracy
FROM final f JOIN days d ON d.ticker = f.ticker LEFT JOIN acc a ON a.ticker = f.ticker AND a.strategy = f.strategy
"""

_AFTER = {f"{half}{sign}": _count(half, f"(p || '{sign}')") for half in ("s1", "s2") for sign in "+-"}
TICKER_PATTERN_STABILITY_SQL = f"""
WITH halves AS (
  SELECT ticker, coalesce(string_agg(direction, '' ORDER BY trade_date) FILTER (WHERE trade_date < DATE '2017-07-01'), '') AS s1,
         coalesce(string_agg(direction, '' ORDER BY trade_date) FILTER (WHERE trade_date >= DATE '2017-07-01'), '') AS s2
  FROM ({SERIES_SQL}) WHERE split = 'train' GROUP BY ticker
),
patterns AS (SELECT a || b || c AS p FROM (VALUES ('+'), ('-')) x(a), (VALUES ('+'), ('-')) y(b), (VALUES ('+'), ('-')) z(c)),
n AS (SELECT ticker, p, {_AFTER['s1+']} AS u1, {_AFTER['s1-']} AS d1, {_AFTER['s2+']} AS u2, {_AFTER['s2-']} AS d2 FROM halves, patterns),
shares AS (SELECT *, coalesce(u1 / nullif(u1 + d1, 0), 0) AS p1, coalesce(u2 / nullif(u2 + d2, 0), 0) AS p2 FROM n)
SELECT ticker, p AS pattern, u1 + d1 AS first_count, u2 + d2 AS second_count, p1 AS first_probability, p2 AS second_probability,
       p2 - p1 AS change
FROM shares
"""

STRATEGY_DRAWDOWN_SQL = f"""
WITH curves AS (
  SELECT ticker, strategy, trade_date, equity FROM ({SIGNAL_STRATEGY_EQUITY_SQL})
  UNION ALL SELECT ticker, 'hold', trade_date, equity FROM ({BUY_AND_HOLD_EQUITY_SQL})
),
falls AS (SELECT *, 1 - equity / max(equity) OVER (PARTITION BY ticker, strategy ORDER BY trade_date) AS fall FROM curves),
worst AS (SELECT ticker, strategy, max(fall) AS most FROM falls GROUP BY ALL),
troughs AS (SELECT ticker, strategy, most, min(trade_date) AS trough FROM falls JOIN worst USING (ticker, strategy)
            WHERE fall >= most - 1e-9 GROUP BY ALL),
tops AS (SELECT ticker, strategy, most, trough, max(equity) AS top FROM troughs JOIN curves USING (ticker, strategy)
         WHERE trade_date <= trough GROUP BY ALL)
SELECT ticker, strategy, most AS max_drawdown, min(trade_date) AS peak_date, trough AS trough_date
FROM tops JOIN curves USING (ticker, strategy)
WHERE trade_date <= trough AND equity >= top * (1 - 1e-9) GROUP BY ticker, strategy, most, trough
"""

WALK_FORWARD_DIRECTION_BACKTEST_SQL = f"""
WITH series AS ({SERIES_SQL}),
pos AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS pos FROM series),
al AS ({ALL_STRINGS_SQL}),
earlier AS (SELECT ticker, y, string_agg(direction, '' ORDER BY trade_date) AS e
            FROM series, (VALUES (2017), (2018), (2019), (2020)) t(y) WHERE year < y GROUP BY ticker, y),
contexts AS (
  SELECT r.ticker, r.year, r.direction, w, e, CASE WHEN pos > w THEN substr(al.s, (pos - w)::INTEGER, w) END AS c,
         CASE WHEN daily_return IS NULL OR isnan(daily_return) THEN 1.0 ELSE 1.0 + daily_return END AS growth
  FROM pos r JOIN al ON al.ticker = r.ticker JOIN earlier ON earlier.ticker = r.ticker AND y = r.year, (VALUES (2), (3), (4)) v(w)
),
predicted AS (SELECT *, CASE WHEN c IS NULL THEN NULL WHEN {_count('e', "(c || '+')")} > {_count('e', "(c || '-')")} THEN '+' ELSE '-' END AS p
              FROM contexts)
SELECT ticker, year, w AS width, count(*) AS days, count(*) FILTER (WHERE p = direction) AS correct,
       count(*) FILTER (WHERE p = direction) / count(*) * 100 AS accuracy,
       product(CASE WHEN p = '+' THEN growth ELSE 1.0 END) AS strategy_growth, product(growth) AS hold_growth
FROM predicted GROUP BY ticker, year, w
"""

_SIGNALS = {w: _prob(f"(right(s, {w}) || '+')", f"(right(s, {w}) || '-')") for w in (2, 3, 4)}
NEXT_DAY_DIRECTION_SIGNALS_SQL = f"""
WITH strings AS (SELECT ticker, max(trade_date) AS last_date, string_agg(direction, '' ORDER BY trade_date) AS s FROM ({SERIES_SQL}) GROUP BY ticker),
chances AS (SELECT ticker, last_date, {", ".join(f"CASE WHEN length(s) >= {w} THEN {p} END AS p{w}" for w, p in _SIGNALS.items())} FROM strings),
signals AS (SELECT *, {", ".join(f"CASE WHEN p{w} > 0.5 THEN '+' WHEN p{w} IS NOT NULL THEN '-' END AS w{w}" for w in _SIGNALS)} FROM chances)
SELECT *, CASE WHEN w2 IS NULL OR w3 IS NULL THEN NULL WHEN w2 = '+' AND w3 = '+' THEN '+' ELSE '-' END AS ensemble FROM signals
"""
