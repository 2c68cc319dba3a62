-- Distinct symbols and poll times among crypto rows, NULL counted once.
SELECT count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS symbol_count,
       count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS timestamp_count
FROM rate_ticks WHERE "type" = 'crypto'
