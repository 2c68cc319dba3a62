-- Linear-trend back-test and forecast per window, with RMSE over the last 10 windows.
WITH t AS (
  SELECT symbol, msg_id, "timestamp" AS ms, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks
  WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
k AS (SELECT *, unnest(range(0, 11)) AS k FROM t),
w AS (SELECT *, (floor(ms / 10000) - k) * 10000 AS ws FROM k),
ranked AS (
  SELECT ws, symbol, price, row_number() OVER (PARTITION BY ws, symbol ORDER BY ms, msg_id) AS i,
         count(*) OVER (PARTITION BY ws, symbol) AS n
  FROM w WHERE ms >= ws AND ms < ws + 110000),
agg AS (
  SELECT ws, symbol, any_value(n) AS n,
         max(CASE WHEN i = n THEN price END) AS last_price,
         max(CASE WHEN i = 1 THEN price END) AS first_price,
         max(CASE WHEN i = 2 THEN price END) AS second_price,
         sum(CASE WHEN i <= n - 1 THEN (6 * i - 2 * (n - 1) - 4) * price END) AS back_num,
         sum(CASE WHEN i >= 2 THEN (6 * (i - 1) - 2 * (n - 1) - 4) * price END) AS next_num
  FROM ranked GROUP BY ws, symbol),
f AS (
  SELECT make_timestamp(CAST(ws AS BIGINT) * 1000) AS start_window,
         make_timestamp(CAST(ws + 110000 AS BIGINT) * 1000) AS end_window,
         symbol AS currency,
         CASE WHEN n = 1 THEN first_price WHEN n = 2 THEN second_price
              ELSE next_num / ((n - 1) * (n - 2)) END AS prediction_lr,
         last_price AS real_previous_value,
         CASE WHEN n = 1 THEN first_price WHEN n = 2 THEN first_price
              ELSE back_num / ((n - 1) * (n - 2)) END AS prediction_previous_value_lr
  FROM agg)
SELECT start_window, end_window, currency, prediction_lr,
       sqrt(avg(power(real_previous_value - prediction_previous_value_lr, 2))
            OVER (PARTITION BY currency ORDER BY end_window ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS rolling_rmse_lr,
       real_previous_value, prediction_previous_value_lr
FROM f
