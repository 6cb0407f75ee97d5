"""Reference SQL (DuckDB dialect) for the report jobs."""

from marketfold.plans.sql_prices import LATEST_QUOTE_FROM_BARS_SQL, STATS_CTE, STOCK_STATISTICS_SQL
from marketfold.plans.sql_risk import BACKTEST_CTE, CORRELATION_SQL

SEARCH_UNIVERSE_SQL = """SELECT term, name, symbol, market, entries FROM (
  SELECT coalesce(search_alias, name) AS term, name, symbol, market,
         count(*) OVER (PARTITION BY coalesce(search_alias, name)) AS entries,
         row_number() OVER (PARTITION BY coalesce(search_alias, name)
                            ORDER BY CASE WHEN market = 'India' THEN 1 WHEN market = 'US' THEN 2
                                          WHEN market IN ('Europe', 'Switzerland') THEN 3
                                          WHEN market IN ('Japan', 'Korea', 'Hong Kong') THEN 4 ELSE 0 END DESC,
                                     listed_at DESC, name DESC, symbol DESC) AS rn
  FROM instruments) WHERE rn = 1"""

LIVE_PRICE_TABLE_SQL = f"""SELECT q.name, i.symbol, i.market, coalesce(i.sector, 'Unknown') AS sector,
       format('{{:,.2f}}', q.price) || ' ' || coalesce(i.currency, 'USD') AS price_txt,
       (CASE WHEN change > 0 THEN '+' ELSE '' END) || printf('%.2f', change + 0.0) AS change_txt,
       (CASE WHEN change_pct > 0 THEN '+' ELSE '' END) || printf('%.2f', change_pct + 0.0) || '%' AS change_pct_txt
FROM ({LATEST_QUOTE_FROM_BARS_SQL}) q JOIN instruments i USING (name)"""

PROFILE_ALLOCATIONS_SQL = """WITH p(profile) AS (VALUES ('Conservative'), ('Moderate'), ('Aggressive')),
h AS (SELECT p.profile, h.portfolio_id, h.name, h.weight_pct, h.saved_at
      FROM holdings h JOIN p ON lower(h.profile) = lower(p.profile)),
latest AS (SELECT profile, portfolio_id FROM (
             SELECT *, row_number() OVER (PARTITION BY profile ORDER BY saved_at DESC, portfolio_id DESC) AS rn FROM h)
           WHERE rn = 1)
SELECT profile, name, sum(weight_pct) AS weight
FROM (SELECT DISTINCT profile, name, weight_pct, saved_at FROM h JOIN latest USING (profile, portfolio_id))
GROUP BY profile, name"""


PORTFOLIO_DRAWDOWNS_SQL = f"""WITH {BACKTEST_CTE},
grown AS (SELECT portfolio_id, date, product(1 + port_return) OVER (PARTITION BY portfolio_id ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM backtest),
peaked AS (SELECT *, greatest(1.0, max(v) OVER (PARTITION BY portfolio_id ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak FROM grown),
troughs AS (SELECT *, 1 - v / peak AS loss FROM peaked
            QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY 1 - v / peak DESC, date) = 1)
SELECT t.portfolio_id, 100 * t.loss AS max_drawdown_pct,
       min(g.date) FILTER (WHERE t.loss > 0 AND t.peak > 1 AND g.v >= t.peak AND g.date <= t.date) AS peak_date,
       CASE WHEN t.loss > 0 THEN t.date END AS trough_date,
       min(g.date) FILTER (WHERE t.loss > 0 AND g.v >= t.peak AND g.date > t.date) AS recovery_date
FROM troughs t JOIN grown g ON g.portfolio_id = t.portfolio_id GROUP BY t.portfolio_id, t.loss, t.date, t.peak"""

# The same statement over the last landing of each bar instead of the first.
_LAST_LANDED_CTE = STATS_CTE.replace("ORDER BY fetched_at, close, open, high, low, volume, symbol",
                                     "ORDER BY fetched_at DESC, close DESC, open DESC, high DESC, low DESC")
CORRECTION_IMPACT_SQL = f"""WITH a AS (WITH {STATS_CTE} SELECT * FROM stats),
b AS (WITH {_LAST_LANDED_CTE} SELECT * FROM stats),
x AS (WITH {STATS_CTE} SELECT name, date, close FROM stored),
y AS (WITH {_LAST_LANDED_CTE} SELECT name, date, close FROM stored),
d AS (SELECT name, count(*) FILTER (WHERE x.close <> y.close) AS corrected_bars FROM x JOIN y USING (name, date) GROUP BY name)
SELECT name, corrected_bars, a.ann_return, a.ann_risk, a.sharpe, b.ann_return AS new_return, b.ann_risk AS new_risk,
       b.sharpe AS new_sharpe
FROM a JOIN b USING (name) JOIN d USING (name)"""

MARKET_SCOPED_RISK_SQL = f"""WITH s AS ({STOCK_STATISTICS_SQL}), c AS ({CORRELATION_SQL}),
sets AS (SELECT DISTINCT list_sort(list_distinct(markets)) AS markets FROM scenarios),
m AS (SELECT coalesce(array_to_string(sets.markets, ', '), 'ALL') AS selection, s.*
      FROM sets JOIN s ON sets.markets IS NULL OR list_contains(sets.markets, s.market))
SELECT selection, name_a, name_b, corr, x.ann_return, x.ann_risk, x.sharpe
FROM m x JOIN c ON c.name_a = x.name JOIN (SELECT selection, name AS name_b FROM m) y USING (selection, name_b)"""
