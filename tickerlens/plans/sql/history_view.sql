-- Hourly mean price and tick count, and article count, per coin.
WITH t AS (
  SELECT symbol, date_trunc('hour', make_timestamp("timestamp" * 1000)) AS hour_start, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
p AS (SELECT symbol, hour_start, avg(price) AS mean_price, count(*) AS tick_count FROM t GROUP BY ALL),
a AS (
  SELECT symbol, date_trunc('hour', make_timestamp("timestamp" * 1000)) AS hour_start, count(*) AS article_count
  FROM (SELECT 'BTC' AS symbol, * FROM news_articles WHERE contains(content, 'BTC') OR contains(content, 'Bitcoin')
        UNION ALL SELECT 'ETH', * FROM news_articles WHERE contains(content, 'ETH') OR contains(content, 'Ethereum')
        UNION ALL SELECT 'DOGE', * FROM news_articles WHERE contains(content, 'DOGE') OR contains(content, 'Dogecoin'))
  WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.symbol, a.symbol) AS symbol, coalesce(p.hour_start, a.hour_start) AS hour_start, p.mean_price,
       coalesce(p.tick_count, 0) AS tick_count, coalesce(a.article_count, 0) AS article_count
FROM p FULL JOIN a ON p.symbol = a.symbol AND p.hour_start = a.hour_start
