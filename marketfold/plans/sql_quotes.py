"""Reference SQL (DuckDB dialect) for the quote jobs and the refresh health checks."""

from marketfold.plans.sql_risk import PANEL_CTE


def _usable(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) AND {c} <> 0 THEN {c} END)"


def _round(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {scale}) AS DOUBLE)"


QUOTE_LOG_CTE = f"""
src AS (
  SELECT name, quoted_at, fetched_at,
         coalesce({_usable('fast_last_price')}, {_usable('fast_regular_price')}) AS fast,
         coalesce({_usable('info_current_price')}, {_usable('info_regular_price')}, {_usable('info_nav_price')}) AS info,
         {_round(_usable('hist_last_close'), 2)} AS hist,
         {_usable('fast_prev_close')} AS fast_prev, {_usable('info_prev_close')} AS info_prev,
         {_usable('hist_prev_close')} AS hist_prev
  FROM quotes),
resolved AS (
  SELECT name, quoted_at, fetched_at, coalesce(fast, info, hist) AS p,
         CASE WHEN fast IS NOT NULL THEN fast_prev WHEN info IS NOT NULL THEN info_prev
              WHEN hist IS NOT NULL THEN hist_prev ELSE info_prev END AS prev
  FROM src),
changed AS (SELECT *, {_round('p - prev', 4)} AS change FROM resolved),
log AS (
  SELECT c.name, i.market, coalesce(i.sector, 'Unknown') AS sector, coalesce(i.currency, 'USD') AS currency,
         {_round('c.p', 2)} AS price, {_round('c.prev', 2)} AS prev_close, c.change,
         CASE WHEN c.change <> 0 THEN {_round('c.change * 100 / c.prev', 2)} END AS change_pct,
         c.quoted_at, c.fetched_at
  FROM changed c JOIN instruments i ON i.name = c.name),
board AS (
  SELECT name, market, price, prev_close, change, change_pct, quoted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY quoted_at DESC, fetched_at DESC,
                                 price DESC NULLS LAST, prev_close DESC NULLS LAST, change DESC NULLS LAST,
                                 change_pct DESC NULLS LAST, market DESC) AS rn
    FROM log) WHERE rn = 1)"""

QUOTE_LOG_SQL = f"WITH {QUOTE_LOG_CTE}\nSELECT * FROM log"

QUOTE_BOARD_SQL = f"WITH {QUOTE_LOG_CTE}\nSELECT * FROM board"

MARKET_BREADTH_SQL = f"""WITH {QUOTE_LOG_CTE},
markets(market) AS (VALUES ('US'), ('India'), ('Europe'), ('Japan'), ('Korea'), ('Hong Kong'), ('Switzerland')),
counts AS (SELECT market, count(*) AS stocks, count(*) FILTER (WHERE change_pct > 0) AS gainers,
                  count(*) FILTER (WHERE change_pct < 0) AS losers FROM board GROUP BY market)
SELECT m.market, coalesce(c.stocks, 0) AS stocks, coalesce(c.gainers, 0) AS gainers, coalesce(c.losers, 0) AS losers
FROM markets m LEFT JOIN counts c USING (market)"""

MOVERS_SQL = f"""WITH {QUOTE_LOG_CTE}
SELECT row_number() OVER (ORDER BY change_pct ASC NULLS LAST, name) AS rank, name, change_pct,
       coalesce(change_pct < 0, false) AS is_down
FROM board"""

HEALTH_CHECKS_SQL = f"""WITH {PANEL_CTE},{QUOTE_LOG_CTE}
SELECT 'quotes_present' AS rule, (SELECT count(*) FROM quotes) AS value, 1 AS threshold,
       (SELECT count(*) FROM quotes) >= 1 AS passed
UNION ALL
SELECT 'missing_prices', (SELECT count(*) FROM log WHERE price IS NULL), 5,
       (SELECT count(*) FROM log WHERE price IS NULL) <= 5
UNION ALL
SELECT 'prices_present', (SELECT count(*) FROM stored), 1, (SELECT count(*) FROM stored) >= 1
UNION ALL
SELECT 'panel_stocks', (SELECT count(*) FROM passets), 10, (SELECT count(*) FROM passets) >= 10"""
