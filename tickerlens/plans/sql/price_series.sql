-- Each followed coin's usable crypto ticks numbered by time then msg_id.
WITH t AS (
  SELECT symbol, msg_id, make_timestamp("timestamp" * 1000) AS ts, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks
  WHERE "type" = 'crypto' AND symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE)))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts, msg_id) AS position, msg_id, ts, price FROM t
