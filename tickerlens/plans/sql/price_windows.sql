-- Prices per coin and 110 s window sliding by 10 s, ordered by time then msg_id.
WITH t AS (
  SELECT symbol, msg_id, "timestamp" AS ms, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks
  WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
k AS (SELECT *, unnest(range(0, 11)) AS k FROM t),
w AS (SELECT *, (floor(ms / 10000) - k) * 10000 AS ws FROM k)
SELECT make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws + 110000 AS BIGINT) * 1000) AS window_end,
       symbol, list(price ORDER BY ms, msg_id) AS prices
FROM w WHERE ms >= ws AND ms < ws + 110000
GROUP BY ws, symbol
