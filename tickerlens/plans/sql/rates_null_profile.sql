-- NULL cells per column of the crypto price rows.
SELECT column_name, null_count FROM (
  SELECT count(*) - count(msg_id) AS msg_id, count(*) - count(arrived_at) AS arrived_at,
         count(*) - count(id) AS id, count(*) - count(symbol) AS symbol,
         count(*) - count(currencySymbol) AS currencySymbol, count(*) - count("type") AS "type",
         count(*) - count(changePercent24Hr) AS changePercent24Hr, count(*) - count(supply) AS supply,
         count(*) - count(priceUsd) AS priceUsd, count(*) - count("timestamp") AS "timestamp"
  FROM rate_ticks WHERE "type" = 'crypto')
UNPIVOT (null_count FOR column_name IN (msg_id, arrived_at, id, symbol, currencySymbol, "type", changePercent24Hr, supply, priceUsd, "timestamp"))
