-- Curated rates: followed coins, parsed price, poll time in UTC.
SELECT id, symbol,
       CASE WHEN regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(priceUsd) AS DOUBLE)
            WHEN trim(priceUsd) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS rateusd,
       make_timestamp("timestamp" * 1000) AS time_stamp
FROM rate_ticks
WHERE symbol IN ('BTC', 'ETH', 'DOGE')
