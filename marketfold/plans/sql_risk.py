"""Reference SQL (DuckDB dialect) for the panel, moment and portfolio jobs.

Coverage thresholds multiply as doubles (``0.7::DOUBLE``), as the jobs do, so ``floor`` sees the same
value in both engines. The zero-filled covariance is computed the long way here, over the filled
grid, as an independent check of the jobs' sparse formula.
"""

from marketfold.plans.sql_prices import RETURNS_CTE, STATS_CTE

PANEL_CTE = RETURNS_CTE + """,
n_all AS (SELECT count(DISTINCT name) AS n FROM returns),
pdates AS (SELECT date, count(*) AS stocks FROM returns GROUP BY date
           HAVING count(*) >= floor(0.7::DOUBLE * (SELECT n FROM n_all))),
panel AS (SELECT * FROM returns WHERE date IN (SELECT date FROM pdates)),
t_all AS (SELECT count(*) AS t FROM pdates),
passets AS (SELECT name, count(*) AS returns FROM panel GROUP BY name
            HAVING count(*) >= floor(0.8::DOUBLE * (SELECT t FROM t_all))),
means AS (
  SELECT p.name,
         CASE WHEN max(a.name) IS NOT NULL THEN sum(p.daily_return) / (SELECT t FROM t_all) END AS mean_filled,
         avg(p.daily_return) AS mean_present
  FROM panel p LEFT JOIN passets a ON a.name = p.name GROUP BY p.name),
filled AS (
  SELECT a.name, d.date, coalesce(p.daily_return, 0.0) AS r
  FROM passets a CROSS JOIN pdates d LEFT JOIN panel p ON p.name = a.name AND p.date = d.date),
cov_filled AS (
  SELECT x.name AS name_a, y.name AS name_b, covar_samp(x.r, y.r) AS cov
  FROM filled x JOIN filled y ON x.date = y.date GROUP BY 1, 2)"""

PANEL_DATES_SQL = f"WITH {PANEL_CTE}\nSELECT date, stocks FROM pdates"

PANEL_ASSETS_SQL = f"WITH {PANEL_CTE}\nSELECT name, returns FROM passets"

MEAN_RETURNS_SQL = f"WITH {PANEL_CTE}\nSELECT name, mean_filled, mean_present FROM means"

COVARIANCE_FILLED_SQL = f"WITH {PANEL_CTE}\nSELECT name_a, name_b, cov FROM cov_filled"

COVARIANCE_PAIRWISE_SQL = f"""WITH {PANEL_CTE},
names AS (SELECT DISTINCT name FROM panel),
pairs AS (SELECT x.name AS name_a, y.name AS name_b, count(*) AS n,
                 covar_samp(x.daily_return, y.daily_return) AS cov
          FROM panel x JOIN panel y ON x.date = y.date GROUP BY 1, 2)
SELECT a.name AS name_a, b.name AS name_b, CASE WHEN p.n >= 2 THEN p.cov END AS cov
FROM names a CROSS JOIN names b LEFT JOIN pairs p ON p.name_a = a.name AND p.name_b = b.name"""

CORRELATION_SQL = f"""WITH {PANEL_CTE},
names AS (SELECT DISTINCT name FROM returns),
pairs AS (SELECT x.name AS name_a, y.name AS name_b, count(*) AS n,
                 var_samp(x.daily_return) AS va, var_samp(y.daily_return) AS vb,
                 corr(x.daily_return, y.daily_return) AS c
          FROM panel x JOIN panel y ON x.date = y.date GROUP BY 1, 2)
SELECT a.name AS name_a, b.name AS name_b,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN
            CASE WHEN a.name = b.name THEN 1.0 ELSE greatest(-1.0, least(1.0, p.c)) END END AS corr
FROM names a CROSS JOIN names b LEFT JOIN pairs p ON p.name_a = a.name AND p.name_b = b.name"""

EQUAL_WEIGHT_BENCHMARK_SQL = f"""WITH {PANEL_CTE}
SELECT date, sum(daily_return) / (SELECT count(DISTINCT name) FROM panel) AS bench_return FROM panel GROUP BY date"""

HOLDINGS_CTE = """
h AS (SELECT DISTINCT * FROM holdings),
hw AS (SELECT portfolio_id, name, sum(weight_pct) AS weight_pct FROM h GROUP BY 1, 2)"""

ALLOCATION_OTHERS_SQL = f"""WITH {HOLDINGS_CTE}
SELECT portfolio_id, name AS label, weight_pct AS weight FROM hw WHERE weight_pct >= 2
UNION ALL
SELECT portfolio_id, 'Others' AS label, round(sum(weight_pct), 2) AS weight FROM hw WHERE weight_pct < 2
GROUP BY portfolio_id HAVING sum(weight_pct) > 0"""

ALLOCATION_TABLE_SQL = f"""WITH {HOLDINGS_CTE}
SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY weight_pct DESC, name) AS INTEGER)
       AS rank, name, weight_pct
FROM h WHERE weight_pct > 0.5"""

TOP_HOLDINGS_SQL = f"""WITH {HOLDINGS_CTE}
SELECT * FROM (
  SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY weight_pct DESC, name) AS INTEGER)
         AS rank, name, weight_pct FROM h) WHERE rank <= 5"""

POSITION_AMOUNTS_SQL = f"""WITH {HOLDINGS_CTE}
SELECT portfolio_id, name, weight_pct,
       CAST(round(CAST(weight_pct / 100 * 100000 AS DECIMAL(38,12)), 2) AS DOUBLE) AS amount
FROM h WHERE weight_pct >= 1"""

EXPOSURE_SQL = f"""WITH {HOLDINGS_CTE},
j AS (SELECT h.portfolio_id, h.weight_pct, i.market, i.sector FROM h JOIN instruments i ON i.name = h.name)
SELECT portfolio_id, 'market' AS dimension, market AS value, sum(weight_pct) AS weight FROM j GROUP BY 1, 3
UNION ALL
SELECT portfolio_id, 'sector' AS dimension, sector AS value, sum(weight_pct) AS weight FROM j
WHERE sector IS NOT NULL GROUP BY 1, 3"""

CONTRIB_CTE = STATS_CTE + """,""" + HOLDINGS_CTE + """,
contrib AS (
  SELECT h.portfolio_id, h.name, h.weight_pct, s.ann_return, s.ann_risk, h.weight_pct / 100 * s.ann_return AS contrib
  FROM h LEFT JOIN stats s ON s.name = h.name)"""

HOLDING_CONTRIBUTIONS_SQL = f"WITH {CONTRIB_CTE}\nSELECT * FROM contrib"

PORTFOLIO_OVERVIEW_SQL = f"""WITH {CONTRIB_CTE},
o AS (
  SELECT portfolio_id, sum(weight_pct) AS total_weight, arg_min(name, (-weight_pct, name)) AS top_holding,
         count(*) FILTER (WHERE weight_pct >= 2) AS holdings_2pct,
         coalesce(sum(contrib), 0.0) AS exp_return,
         sum((weight_pct / 100) * (weight_pct / 100) * coalesce(ann_risk, 15.0)) AS risk_proxy
  FROM contrib GROUP BY portfolio_id)
SELECT portfolio_id, total_weight, top_holding, holdings_2pct, exp_return, 100000 * exp_return / 100 AS gain,
       risk_proxy, CASE WHEN risk_proxy > 0 THEN (exp_return - 5) / risk_proxy ELSE 0.0 END AS sharpe_proxy
FROM o"""

PORTFOLIO_METRICS_SQL = f"""WITH {PANEL_CTE},""" + HOLDINGS_CTE + """,
wk AS (SELECT portfolio_id, name, weight_pct / 100 AS w FROM hw WHERE name IN (SELECT name FROM passets)),
ret AS (SELECT portfolio_id, 252 * sum(w * mean_filled) AS ret FROM wk JOIN means USING (name) GROUP BY 1),
var AS (SELECT x.portfolio_id, sum(x.w * y.w * c.cov) AS v
        FROM wk x JOIN wk y ON x.portfolio_id = y.portfolio_id
        JOIN cov_filled c ON c.name_a = x.name AND c.name_b = y.name GROUP BY 1)
SELECT portfolio_id, ret, sqrt(greatest(252 * v, 0)) AS risk,
       CASE WHEN sqrt(greatest(252 * v, 0)) > 0 THEN (ret - 0.05) / sqrt(greatest(252 * v, 0)) ELSE 0.0 END AS sharpe
FROM ret JOIN var USING (portfolio_id)"""

BACKTEST_CTE = PANEL_CTE + "," + HOLDINGS_CTE + """,
wp AS (SELECT * FROM hw WHERE name IN (SELECT DISTINCT name FROM panel)),
wn AS (SELECT portfolio_id, name, weight_pct / nullif(sum(weight_pct) OVER (PARTITION BY portfolio_id), 0) AS w FROM wp),
grid AS (SELECT p.portfolio_id, d.date FROM (SELECT DISTINCT portfolio_id FROM wn WHERE w IS NOT NULL) p CROSS JOIN pdates d),
daily AS (SELECT wn.portfolio_id, r.date, sum(wn.w * r.daily_return) AS r
          FROM wn JOIN panel r ON r.name = wn.name WHERE wn.w IS NOT NULL GROUP BY 1, 2),
backtest AS (SELECT g.portfolio_id, g.date, coalesce(d.r, 0.0) AS port_return
             FROM grid g LEFT JOIN daily d ON d.portfolio_id = g.portfolio_id AND d.date = g.date)"""

PORTFOLIO_BACKTEST_SQL = f"WITH {BACKTEST_CTE}\nSELECT * FROM backtest"

CUMULATIVE_RETURNS_SQL = f"""WITH {BACKTEST_CTE},
series AS (
  SELECT CAST(portfolio_id AS VARCHAR) AS series, date, port_return AS r FROM backtest
  UNION ALL
  SELECT 'benchmark' AS series, date, sum(daily_return) / (SELECT count(DISTINCT name) FROM panel) AS r
  FROM panel GROUP BY date)
SELECT series, date,
       100 * (product(1 + r) OVER (PARTITION BY series ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) AS cum_return_pct
FROM series"""
