-- Message status: first problem found, else duplicate of an earlier payload, else ok.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(priceUsd) AS DOUBLE) END AS p,
         min(msg_id) OVER (PARTITION BY id, symbol, currencySymbol, "type", changePercent24Hr, supply, priceUsd, "timestamp") AS first_id
  FROM rate_ticks)
SELECT msg_id,
       CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN symbol IS NULL OR regexp_full_match(symbol, '\s*') THEN 'missing_symbol'
            WHEN p IS NULL OR isnan(p) THEN 'bad_price'
            WHEN msg_id > first_id THEN 'duplicate'
            ELSE 'ok' END AS status
FROM t
