-- Distinct symbols among crypto rows; NULL is one value.
SELECT DISTINCT symbol FROM rate_ticks WHERE "type" = 'crypto'
