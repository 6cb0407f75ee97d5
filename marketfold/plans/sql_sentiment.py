"""Reference SQL (DuckDB dialect) for the news and sentiment jobs.

Run date 2025-01-01 00:00, a seven-day window and ten articles per instrument, as the jobs default.
"""

from marketfold.plans.sql_prices import RETURNS_CTE

RECENT_CTE = """
keys AS (SELECT name, coalesce(search_alias, name) AS q FROM instruments),
win AS (SELECT * FROM articles WHERE language = 'en'
          AND published_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
          AND published_at <= TIMESTAMP '2025-01-01 00:00:00'),
matched AS (SELECT k.name, w.article_id, w.relevance_rank, w.title, w.description
            FROM win w JOIN keys k ON w.query = k.q),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY name, article_id
                                        ORDER BY relevance_rank, title NULLS FIRST, description NULLS FIRST) AS rn
           FROM matched) WHERE rn = 1),
recent AS (SELECT * FROM (
             SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY relevance_rank, article_id) AS INTEGER)
                    AS rank, article_id, title, description FROM best) WHERE rank <= 10)"""

LEXICON_CTE = """
arts AS (SELECT article_id, title, description FROM (
           SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY relevance_rank, fetched_at,
                                        coalesce(title, '') || '. ' || coalesce(description, '')) AS rn
           FROM articles) WHERE rn = 1),
txt AS (SELECT article_id, coalesce(title, '') || '. ' || coalesce(description, '') AS t FROM arts),
toks AS (SELECT article_id, lower(unnest(regexp_extract_all(t, '\\p{L}+'))) AS token FROM txt),
sums AS (SELECT k.article_id, sum(l.valence) AS s, count(l.valence) AS hits,
                coalesce(sum(CASE WHEN l.valence > 0 THEN l.valence END), 0) AS p,
                coalesce(sum(CASE WHEN l.valence < 0 THEN -l.valence END), 0) AS q,
                count(*) FILTER (WHERE l.valence IS NULL) AS u
         FROM toks k LEFT JOIN lexicon l ON l.token = k.token GROUP BY k.article_id),
lex AS (
  SELECT x.article_id,
         CASE WHEN coalesce(hits, 0) > 0 THEN s / sqrt(s * s + 15) ELSE 0.0 END AS compound,
         CASE WHEN coalesce(p + q + u, 0) > 0 THEN p / (p + q + u) ELSE 0.0 END AS pos,
         CASE WHEN coalesce(p + q + u, 0) > 0 THEN q / (p + q + u) ELSE 0.0 END AS neg,
         CASE WHEN coalesce(p + q + u, 0) > 0 THEN u / (p + q + u) ELSE 1.0 END AS neu
  FROM txt x LEFT JOIN sums USING (article_id))"""

STOCK_CTE = RECENT_CTE + "," + LEXICON_CTE + """,
per AS (SELECT r.name, count(*) AS n, avg(l.compound) AS m,
               list(r.title ORDER BY r.rank) FILTER (WHERE r.title IS NOT NULL) AS heads
        FROM recent r LEFT JOIN lex l ON l.article_id = r.article_id GROUP BY r.name),
stock AS (
  SELECT i.name, coalesce(p.n, 0) AS articles_found, round(coalesce(p.m, 0.0), 4) AS score,
         CASE WHEN coalesce(p.m, 0.0) > 0.15 THEN 'positive' WHEN coalesce(p.m, 0.0) < -0.15 THEN 'negative'
              ELSE 'neutral' END AS label,
         round(abs(coalesce(p.m, 0.0)), 4) AS confidence,
         coalesce(list_slice(p.heads, 1, 5), []::VARCHAR[]) AS headlines
  FROM instruments i LEFT JOIN per p ON p.name = i.name),
exploded AS (
  SELECT name, CAST(generate_subscripts(headlines, 1) AS INTEGER) AS position, unnest(headlines) AS headline,
         label, score FROM stock)"""

RECENT_ARTICLES_SQL = f"WITH {RECENT_CTE}\nSELECT name, rank, article_id, title, description FROM recent"

TOP_HEADLINES_SQL = f"""WITH {RECENT_CTE}
SELECT name, coalesce(list_slice(list(title ORDER BY rank) FILTER (WHERE title IS NOT NULL), 1, 5), []::VARCHAR[])
       AS headlines
FROM recent GROUP BY name"""

LEXICON_SENTIMENT_SQL = f"WITH {LEXICON_CTE}\nSELECT * FROM lex"

STOCK_SENTIMENT_SQL = f"WITH {STOCK_CTE}\nSELECT * FROM stock"

SENTIMENT_COUNTS_SQL = f"""WITH {STOCK_CTE},
labels(label) AS (VALUES ('positive'), ('negative'), ('neutral'))
SELECT l.label, count(s.name) AS stocks FROM labels l LEFT JOIN stock s ON s.label = l.label GROUP BY l.label"""

MARKET_MOOD_SQL = f"""WITH {STOCK_CTE}
SELECT avg(score) AS mean_score,
       CASE WHEN avg(score) > 0.15 THEN 'BULLISH' WHEN avg(score) < -0.15 THEN 'BEARISH' ELSE 'NEUTRAL' END AS mood
FROM stock"""

SENTIMENT_BY_GROUP_SQL = f"""WITH {STOCK_CTE},
j AS (SELECT s.score, i.market, i.sector FROM stock s JOIN instruments i ON i.name = s.name),
g AS (SELECT 'market' AS dimension, market AS value, count(*) AS stocks, avg(score) AS mean_score FROM j GROUP BY market
      UNION ALL
      SELECT 'sector', sector, count(*), avg(score) FROM j WHERE sector IS NOT NULL GROUP BY sector)
SELECT dimension, value, stocks, mean_score,
       CASE WHEN mean_score > 0.15 THEN 'positive' WHEN mean_score < -0.15 THEN 'negative' ELSE 'neutral' END AS band
FROM g"""

EXPLODE_HEADLINES_SQL = f"WITH {STOCK_CTE}\nSELECT name, position, headline, label, score FROM exploded"

HEADLINE_FEED_SQL = f"""WITH {STOCK_CTE}
SELECT CAST(row_number() OVER (ORDER BY name, position) AS INTEGER) AS feed_rank, name, headline, label
FROM (SELECT * FROM exploded ORDER BY name, position LIMIT 20)"""

SENTIMENT_RANKING_SQL = f"""WITH {STOCK_CTE},
ordered AS (SELECT name, score, label, row_number() OVER (ORDER BY score DESC, name) AS pos,
                   count(*) OVER () AS n FROM stock)
SELECT 'top' AS side, pos AS rank, name, score, label FROM ordered WHERE pos <= 5
UNION ALL
SELECT 'bottom' AS side, pos AS rank, name, score, label FROM ordered WHERE pos > n - 5"""

MATCH_ARTICLES_SQL = """WITH
arts AS (SELECT article_id, title, description FROM (
           SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY relevance_rank, fetched_at,
                                        coalesce(title, '') || '. ' || coalesce(description, '')) AS rn
           FROM articles) WHERE rn = 1),
atok AS (SELECT DISTINCT article_id,
                lower(upper(unnest(regexp_extract_all(coalesce(title, '') || '. ' || coalesce(description, ''),
                                                      '[\\p{L}\\p{Nd}]+')))) AS term FROM arts),
itok AS (SELECT DISTINCT name,
                lower(upper(unnest(regexp_extract_all(coalesce(search_alias, name), '[\\p{L}\\p{Nd}]+')))) AS term
         FROM instruments),
nterms AS (SELECT name, count(*) AS terms FROM itok GROUP BY name)
SELECT i.name, a.article_id FROM itok i JOIN atok a ON a.term = i.term JOIN nterms n ON n.name = i.name
GROUP BY i.name, a.article_id, n.terms HAVING count(*) = n.terms"""

NEWS_PRICE_REACTION_SQL = f"""WITH {LEXICON_CTE},
{RETURNS_CTE},
news AS (SELECT i.name, a.article_id, min(a.published_at) AS published_at FROM articles a
         JOIN instruments i ON a.query = coalesce(i.search_alias, i.name) WHERE a.language = 'en' GROUP BY i.name, a.article_id),
followed AS (SELECT n.name, l.compound,
                    (SELECT arg_min(r.daily_return, r.date) FROM returns r WHERE r.name = n.name AND r.date > CAST(n.published_at AS DATE)) AS next
             FROM news n JOIN lex l ON l.article_id = n.article_id)
SELECT name, CASE WHEN compound > 0.15 THEN 'positive' WHEN compound < -0.15 THEN 'negative' ELSE 'neutral' END AS tone,
       count(*) AS articles, avg(next) AS mean_return, avg(CASE WHEN next > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM followed WHERE next IS NOT NULL GROUP BY 1, 2"""
