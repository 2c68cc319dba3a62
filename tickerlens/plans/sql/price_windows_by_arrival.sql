-- The sliding windows on broker arrival time.
WITH t AS (
  SELECT symbol, msg_id, epoch_us(arrived_at) AS us, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks
  WHERE symbol IN ('BTC', 'ETH', 'DOGE')
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
k AS (SELECT *, unnest(range(0, 11)) AS k FROM t),
w AS (SELECT *, (floor(us / 10000000) - k) * 10000000 AS ws FROM k)
SELECT make_timestamp(CAST(ws AS BIGINT)) AS window_start,
       make_timestamp(CAST(ws + 110000000 AS BIGINT)) AS window_end,
       symbol, list(price ORDER BY us, msg_id) AS prices
FROM w WHERE us >= ws AND us < ws + 110000000
GROUP BY ws, symbol
