-- Messages arriving more than 15 s after their poll time.
WITH t AS (
  SELECT msg_id, symbol, make_timestamp("timestamp" * 1000) AS event_time, arrived_at,
         (epoch_us(arrived_at) - "timestamp" * 1000) / 1e6 AS delay_seconds
  FROM rate_ticks WHERE "timestamp" IS NOT NULL)
SELECT * FROM t WHERE delay_seconds > 15
