-- One row per non-NULL element of each snapshot, with its 1-based position.
WITH e AS (
  SELECT poll_id, "timestamp", unnest(data) AS el, generate_subscripts(data, 1) AS position FROM rate_polls)
SELECT poll_id, CAST(position AS INTEGER) AS position, make_timestamp("timestamp" * 1000) AS snapshot_time,
       el.id AS id, el.symbol AS symbol, el.currencySymbol AS currencySymbol, el."type" AS "type",
       CASE WHEN regexp_full_match(trim(el.rateUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(el.rateUsd) AS DOUBLE)
            WHEN trim(el.rateUsd) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS rate_usd
FROM e WHERE el IS NOT NULL
