-- Both models' RMSE over each currency's last 10 serving rows; NULL errors skipped.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_window, currency ORDER BY batch_id DESC, written_at DESC) AS rn
                 FROM forecast_batches) WHERE rn = 1)
SELECT end_window, currency,
       sqrt(avg(power(real_previous_value - prediction_previous_value_lr, 2))
            OVER (PARTITION BY currency ORDER BY end_window ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS rmse_lr,
       sqrt(avg(power(real_previous_value - prediction_previous_value_arf, 2))
            OVER (PARTITION BY currency ORDER BY end_window ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS rmse_arf
FROM s
