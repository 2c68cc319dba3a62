-- Last 10 prices of each window, left-padded with their mean, split into features and target.
WITH t AS (
  SELECT symbol, msg_id, "timestamp" AS ms, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks
  WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
k AS (SELECT *, unnest(range(0, 11)) AS k FROM t),
w AS (SELECT *, (floor(ms / 10000) - k) * 10000 AS ws FROM k),
win AS (SELECT ws, symbol, list(price ORDER BY ms, msg_id) AS prices FROM w
        WHERE ms >= ws AND ms < ws + 110000 GROUP BY ws, symbol),
last10 AS (SELECT ws, symbol, prices[greatest(len(prices) - 9, 1):] AS v FROM win),
padded AS (SELECT ws, symbol, list_concat(list_transform(range(10 - len(v)), lambda x: list_avg(v)), v) AS p FROM last10)
SELECT make_timestamp(CAST(ws + 110000 AS BIGINT) * 1000) AS end_window, symbol AS currency,
       p[1:9] AS train_features, p[10] AS target, p[2:10] AS next_features
FROM padded
