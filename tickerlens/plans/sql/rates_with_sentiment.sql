-- Each BTC tick with the mean positive-sentence share of Bitcoin articles in its 120000 ms tumbling window.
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
  SELECT floor("timestamp" / 120000) * 120000 AS ws, msg_id, id, symbol, changePercent24Hr,
         CASE WHEN regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(priceUsd) AS DOUBLE) WHEN trim(priceUsd) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS priceUsd, make_timestamp("timestamp" * 1000) AS currency_timestamp
  FROM rate_ticks WHERE symbol = 'BTC' AND "timestamp" IS NOT NULL)
SELECT make_timestamp(CAST(t.ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(t.ws + 120000 AS BIGINT) * 1000) AS window_end,
       msg_id, id, symbol, changePercent24Hr, priceUsd, currency_timestamp, idx.avg_sentiment
FROM t LEFT JOIN idx ON t.ws = idx.ws
