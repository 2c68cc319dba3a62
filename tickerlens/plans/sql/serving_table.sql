-- Last write per (end_window, currency) by batch_id, then written_at.
SELECT start_window, end_window, currency, prediction_arf, rolling_rmse_arf, prediction_lr, rolling_rmse_lr,
       real_previous_value, prediction_previous_value_lr, prediction_previous_value_arf, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY end_window, currency ORDER BY batch_id DESC, written_at DESC) AS rn
      FROM forecast_batches)
WHERE rn = 1
