"""Reference SQL (DuckDB dialect) for the price jobs, stated directly from each job's definition.

Tables are views under their landed names. Tie-prone roundings go through DECIMAL so that both
engines round the same decimal value half away from zero.
"""

# Bars a first-write-wins load of the default range stores: known name, complete and sane prices,
# first landed per (name, date).
STORED_PRICES_CTE = """
known AS (SELECT DISTINCT name FROM instruments),
in_range AS (SELECT * FROM bars),
valid AS (
  SELECT b.* FROM in_range b JOIN known USING (name)
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND close > 0 AND high >= low),
first_landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, date
                                 ORDER BY fetched_at, close, open, high, low, volume, symbol) AS rn
    FROM valid) WHERE rn = 1),
stored AS (
  SELECT name, date,
         CAST(round(CAST(open AS DECIMAL(38,12)), 4) AS DECIMAL(12,4)) AS open,
         CAST(round(CAST(high AS DECIMAL(38,12)), 4) AS DECIMAL(12,4)) AS high,
         CAST(round(CAST(low AS DECIMAL(38,12)), 4) AS DECIMAL(12,4)) AS low,
         CAST(round(CAST(close AS DECIMAL(38,12)), 4) AS DECIMAL(12,4)) AS close,
         volume
  FROM first_landed)"""

USD_CLOSES_CTE = STORED_PRICES_CTE + """,
usd AS (
  SELECT s.name, s.date, i.currency, CAST(s.close AS DOUBLE) AS close,
         coalesce(f.fx_rate, 1.0) AS fx_rate,
         CAST(s.close AS DOUBLE) * coalesce(f.fx_rate, 1.0) AS close_usd,
         f.fx_rate IS NULL AS fx_missing
  FROM stored s LEFT JOIN instruments i USING (name) LEFT JOIN fx_rates f ON f.currency = i.currency)"""

RETURNS_CTE = USD_CLOSES_CTE + """,
lagged AS (
  SELECT name, date, close_usd,
         lag(close_usd) OVER (PARTITION BY name ORDER BY date) AS prev_close,
         lag(date) OVER (PARTITION BY name ORDER BY date) AS prev_date
  FROM usd),
returns AS (
  SELECT name, date, close_usd / prev_close - 1 AS daily_return,
         CAST(date_diff('day', prev_date, date) AS INTEGER) AS gap_days
  FROM lagged WHERE prev_close IS NOT NULL)"""

STATS_CTE = RETURNS_CTE + """,
agg AS (SELECT name, count(*) AS n, avg(daily_return) AS m, stddev_samp(daily_return) AS s
        FROM returns GROUP BY name),
stats AS (
  SELECT a.name, i.market, i.sector,
         round(25200.0 * a.m, 2) AS ann_return,
         round(100 * sqrt(252) * a.s, 2) AS ann_risk,
         CASE WHEN a.s > 0 THEN round((252 * a.m - 0.05) / (sqrt(252) * a.s), 4) ELSE 0.0 END AS sharpe,
         a.n AS data_points
  FROM agg a LEFT JOIN instruments i USING (name))"""

HISTORY_BACKFILL_SQL = f"""WITH {STORED_PRICES_CTE}
SELECT * FROM stored WHERE date >= DATE '2020-01-01' AND date < DATE '2025-01-01'"""

USD_CLOSES_SQL = f"WITH {USD_CLOSES_CTE}\nSELECT * FROM usd"

CURRENCY_COUNTS_SQL = f"""WITH {USD_CLOSES_CTE}
SELECT currency, count(*) AS rows, any_value(fx_rate) AS fx_rate FROM usd WHERE NOT fx_missing GROUP BY currency"""

RETURNS_SQL = f"WITH {RETURNS_CTE}\nSELECT * FROM returns"

STOCK_STATISTICS_SQL = f"WITH {STATS_CTE}\nSELECT * FROM stats"

SHARPE_RANKING_SQL = f"""WITH {STATS_CTE},
ordered AS (SELECT name, sharpe, row_number() OVER (ORDER BY sharpe DESC, name) AS pos,
                   count(*) OVER () AS n FROM stats)
SELECT 'top' AS side, pos AS rank, name, sharpe FROM ordered WHERE pos <= 5
UNION ALL
SELECT 'bottom' AS side, pos AS rank, name, sharpe FROM ordered WHERE pos > n - 5"""

REPORT_COLUMNS_SQL = f"""WITH {STATS_CTE}
SELECT name,
       (CASE WHEN ann_return > 0 THEN '+' ELSE '' END) || printf('%.2f', ann_return + 0.0) || '%' AS return_txt,
       printf('%.2f', ann_risk + 0.0) || '%' AS risk_txt,
       printf('%.2f', sharpe + 0.0) AS sharpe_txt,
       format('{{:,}}', data_points) AS points_txt
FROM stats"""

LATEST_QUOTE_FROM_BARS_SQL = f"""WITH {STORED_PRICES_CTE},
last2 AS (SELECT name, date, CAST(close AS DOUBLE) AS close,
                 row_number() OVER (PARTITION BY name ORDER BY date DESC) AS rn FROM stored),
per AS (SELECT name, max(date) AS date,
               max(CASE WHEN rn = 1 THEN close END) AS last_close,
               max(CASE WHEN rn = 2 THEN close END) AS prev_close_raw,
               count(*) FILTER (WHERE rn <= 2) AS bars
        FROM last2 WHERE rn <= 2 GROUP BY name),
q AS (SELECT name, date,
             CAST(round(CAST(last_close AS DECIMAL(38,12)), 2) AS DOUBLE) AS price,
             CAST(round(CAST(CASE WHEN bars >= 2 THEN prev_close_raw ELSE last_close END AS DECIMAL(38,12)), 2)
                  AS DOUBLE) AS prev_close
      FROM per),
c AS (SELECT *, CAST(round(CAST(price AS DECIMAL(38,12)) - CAST(prev_close AS DECIMAL(38,12)), 2) AS DOUBLE) AS change FROM q)
SELECT name, price, prev_close, change,
       CASE WHEN prev_close = 0 THEN 0.0
            ELSE CAST(round(CAST(100 * change / prev_close AS DECIMAL(38,12)), 2) AS DOUBLE) END AS change_pct,
       date
FROM c"""

NEWEST_BARS_SQL = f"""WITH {STORED_PRICES_CTE}
SELECT CAST(row_number() OVER (ORDER BY s.date DESC, s.name) AS INTEGER) AS rank, s.name, s.date,
       CAST(s.close AS DOUBLE) AS close, i.market, i.currency
FROM (SELECT * FROM stored ORDER BY date DESC, name LIMIT 8) s LEFT JOIN instruments i USING (name)"""

DATASET_PROFILE_SQL = f"""WITH {STORED_PRICES_CTE}
SELECT count(*) AS rows, count(DISTINCT s.name) AS stocks, count(DISTINCT i.market) AS markets,
       min(s.date) AS first_date, max(s.date) AS last_date
FROM stored s LEFT JOIN instruments i USING (name)"""

LOAD_AUDIT_SQL = """WITH known AS (SELECT DISTINCT name, true AS k FROM instruments),
c AS (
  SELECT b.*, CASE
    WHEN k IS NULL THEN 'unknown'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
         OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR close <= 0 OR high < low THEN 'invalid'
    ELSE 'valid' END AS cls
  FROM bars b LEFT JOIN known USING (name)),
keys AS (SELECT count(*) AS n FROM (SELECT DISTINCT name, date FROM c WHERE cls = 'valid'))
SELECT (SELECT n FROM keys) AS inserted,
       count(*) FILTER (WHERE cls = 'valid') - (SELECT n FROM keys) AS duplicate,
       count(*) FILTER (WHERE cls = 'unknown') AS unknown,
       count(*) FILTER (WHERE cls = 'invalid') AS invalid
FROM c"""

NORMALIZED_BARS_SQL = """SELECT b.name, b.symbol, b.date,
       CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
       CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
       CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       b.volume,
       coalesce(i.market, 'Unknown') AS market, coalesce(i.sector, 'Unknown') AS sector,
       coalesce(i.currency, 'USD') AS currency
FROM bars b LEFT JOIN instruments i USING (name)"""

BARS_IN_WINDOW_SQL = """SELECT name, symbol, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, fetched_at
FROM bars WHERE date >= DATE '2025-01-01' - INTERVAL 7 DAY AND date < DATE '2025-01-01'"""

UNKNOWN_NAME_ROWS_SQL = """SELECT 'bars' AS source, name, count(*) AS rows FROM bars
WHERE name NOT IN (SELECT name FROM instruments) GROUP BY name
UNION ALL
SELECT 'quotes' AS source, name, count(*) AS rows FROM quotes
WHERE name NOT IN (SELECT name FROM instruments) GROUP BY name"""

INCREMENTAL_BAR_REFRESH_SQL = """SELECT name, symbol, date, open, high, low, close, volume, fetched_at FROM (
  SELECT name, symbol, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, fetched_at,
         row_number() OVER (PARTITION BY name, date
                            ORDER BY fetched_at DESC,
                                     CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                     volume DESC NULLS LAST, symbol DESC) AS rn
  FROM bars) WHERE rn = 1"""

INSTRUMENT_MASTER_LOAD_SQL = """WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY listed_at, symbol) AS rn
                 FROM instruments) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY name COLLATE "binary") AS INTEGER) AS stock_id, name, symbol, market,
       sector, currency, TIMESTAMP '2025-01-01 06:00:00' AS created_at
FROM firsts"""

TABLE_COUNTS_SQL = f"""WITH {RETURNS_CTE}
SELECT 'stocks' AS table_name, (SELECT count(DISTINCT name) FROM instruments) AS rows
UNION ALL SELECT 'prices', (SELECT count(*) FROM stored)
UNION ALL SELECT 'live_prices', (SELECT count(*) FROM quotes WHERE name IN (SELECT name FROM instruments))
UNION ALL SELECT 'returns', (SELECT count(*) FROM returns)"""

# Per landing day and stored table: rows added, and rows in the table after it. A return is added on the first
# day on which its own bar and an earlier one of the name are stored.
STORE_REFRESH_SQL = """
WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date FROM bars
              UNION SELECT DISTINCT CAST(fetched_at AS DATE) FROM quotes),
landed AS (
  SELECT name, date, min(CAST(fetched_at AS DATE)) AS run_date FROM bars
  WHERE name IN (SELECT name FROM instruments)
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AND close > 0 AND high >= low
    AND greatest(abs(open), abs(high), abs(low), abs(close)) < 99999999.99995
  GROUP BY name, date),
returned AS (
  SELECT greatest(run_date, min(run_date) OVER (PARTITION BY name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS run_date,
         row_number() OVER (PARTITION BY name ORDER BY date) AS n FROM landed),
added AS (
  SELECT (SELECT min(run_date) FROM days) AS run_date, 'stocks' AS table_name, count(DISTINCT name) AS n FROM instruments
  UNION ALL SELECT run_date, 'prices', count(*) FROM landed GROUP BY run_date
  UNION ALL SELECT run_date, 'returns', count(*) FROM returned WHERE n > 1 GROUP BY run_date
  UNION ALL SELECT CAST(q.fetched_at AS DATE), 'live_prices', count(*) FROM quotes q JOIN instruments i ON i.name = q.name GROUP BY 1)
SELECT d.run_date, t.table_name, CAST(coalesce(a.n, 0) AS BIGINT) AS inserted,
       CAST(sum(coalesce(a.n, 0)) OVER (PARTITION BY t.table_name ORDER BY d.run_date) AS BIGINT) AS total
FROM days d CROSS JOIN (VALUES ('stocks'), ('prices'), ('live_prices'), ('returns')) t(table_name)
LEFT JOIN added a ON a.run_date = d.run_date AND a.table_name = t.table_name
"""
