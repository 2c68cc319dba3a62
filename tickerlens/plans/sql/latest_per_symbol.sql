-- Newest price, newest forecast and newest sentiment-index value per coin.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
l AS (
  SELECT "timestamp", list_transform(
         list_transform(regexp_extract_all(content, '[^.!?]*[a-z][^.!?]*'),
           lambda s: list_reduce(list_transform(regexp_extract_all(lower(s), '[a-z]+'),
                                                lambda t: coalesce(CAST(lex.m[t] AS DOUBLE), 0.0)),
                                 lambda acc, x: acc + x, 0.0)),
         lambda sc: CASE WHEN sc > 0 THEN 'positive' WHEN sc < 0 THEN 'negative' ELSE 'neutral' END) AS labels
  FROM news_articles, lex
  WHERE (contains(content, 'BTC') OR contains(content, 'Bitcoin')) AND "timestamp" IS NOT NULL),
s AS (
  SELECT floor("timestamp" / 120000) * 120000 AS ws,
         CASE WHEN len(labels) > 0 THEN len(list_filter(labels, lambda x: x = 'positive')) / len(labels) END AS score
  FROM l),
idx AS (SELECT ws, avg(score) AS avg_sentiment FROM s GROUP BY ws),
t AS (
  SELECT symbol, msg_id, "timestamp" AS ms, CAST(trim(priceUsd) AS DOUBLE) AS price
  FROM rate_ticks WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))),
lp AS (SELECT symbol, arg_max(price, (ms, msg_id)) AS last_price FROM t GROUP BY symbol),
sv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_window, currency ORDER BY batch_id DESC, written_at DESC) AS rn
                 FROM forecast_batches) WHERE rn = 1),
lf AS (SELECT currency, arg_max(end_window, end_window) AS end_window, arg_max(prediction_lr, end_window) AS prediction_lr,
              arg_max(prediction_arf, end_window) AS prediction_arf FROM sv GROUP BY currency)
SELECT c.currency, lp.last_price, lf.end_window, lf.prediction_lr, lf.prediction_arf,
       (SELECT arg_max(avg_sentiment, ws) FROM idx) AS avg_sentiment
FROM (VALUES ('BTC'), ('ETH'), ('DOGE')) c(currency)
LEFT JOIN lp ON lp.symbol = c.currency LEFT JOIN lf ON lf.currency = c.currency
