-- Serving rows written less than a week before the latest write.
SELECT start_window, end_window, currency, prediction_arf, rolling_rmse_arf, prediction_lr, rolling_rmse_lr,
       real_previous_value, prediction_previous_value_lr, prediction_previous_value_arf, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY end_window, currency ORDER BY batch_id DESC, written_at DESC) AS rn
      FROM forecast_batches)
WHERE rn = 1 AND written_at > (SELECT max(written_at) FROM forecast_batches) - INTERVAL 604800 SECOND
