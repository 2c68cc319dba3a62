-- Mean positive-sentence share of Bitcoin articles per two-minute window.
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
  FROM l)
SELECT make_timestamp(CAST(ws AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(ws + 120000 AS BIGINT) * 1000) AS window_end,
       avg(score) AS avg_sentiment
FROM s GROUP BY ws
