-- Each asset mention with the last usable tick of its coin at or before the article.
WITH m AS (
  SELECT article_id, asset, make_timestamp("timestamp" * 1000) AS article_time,
         CASE asset WHEN 'Bitcoin' THEN 'BTC' WHEN 'Ethereum' THEN 'ETH' ELSE 'DOGE' END AS symbol
  FROM (SELECT 'Bitcoin' AS asset, * FROM news_articles UNION ALL SELECT 'Ethereum', * FROM news_articles
        UNION ALL SELECT 'Doge', * FROM news_articles)
  WHERE "timestamp" IS NOT NULL
    AND (coalesce(regexp_matches(content, '(?i)' || asset), false) OR coalesce(regexp_matches(title, '(?i)' || asset), false))),
t AS (
  SELECT symbol, msg_id, make_timestamp("timestamp" * 1000) AS ts, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE)))
SELECT m.article_id, m.asset, m.article_time, p.ts AS price_time, p.price AS price_usd
FROM m ASOF LEFT JOIN (
  SELECT symbol, ts, arg_max(price, msg_id) AS price FROM t GROUP BY symbol, ts) p
  ON m.symbol = p.symbol AND m.article_time >= p.ts
