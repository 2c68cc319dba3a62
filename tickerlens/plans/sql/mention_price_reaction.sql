-- Mean percentage price change in the hour after coin mentions, per asset and article polarity.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
k AS (
  SELECT title, content, "timestamp",
         list_filter(list_transform(regexp_extract_all(lower(content), '[a-z]+'), lambda t: CAST(lex.m[t] AS DOUBLE)),
                     lambda w: w IS NOT NULL) AS w
  FROM news_articles, lex WHERE "timestamp" IS NOT NULL),
p AS (
  SELECT title, content, "timestamp",
         coalesce(CASE WHEN len(w) > 0 THEN list_reduce(w, lambda acc, x: acc + x, 0.0) / len(w) END, 0.0) AS polarity
  FROM k),
m AS (
  SELECT row_number() OVER () AS mention_id, asset,
         CASE asset WHEN 'Bitcoin' THEN 'BTC' WHEN 'Ethereum' THEN 'ETH' ELSE 'DOGE' END AS symbol,
         make_timestamp("timestamp" * 1000) AS t0, make_timestamp("timestamp" * 1000) + INTERVAL 3600 SECOND AS t1,
         CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS label
  FROM (SELECT 'Bitcoin' AS asset, * FROM p UNION ALL SELECT 'Ethereum', * FROM p UNION ALL SELECT 'Doge', * FROM p)
  WHERE coalesce(regexp_matches(content, '(?i)' || asset), false) OR coalesce(regexp_matches(title, '(?i)' || asset), false)),
t AS (
  SELECT symbol, make_timestamp("timestamp" * 1000) AS ts, arg_max(CAST(trim(priceUsd) AS DOUBLE), msg_id) AS price
  FROM rate_ticks
  WHERE symbol IN ('BTC', 'ETH', 'DOGE') AND "timestamp" IS NOT NULL
    AND regexp_full_match(trim(priceUsd), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(trim(priceUsd) AS DOUBLE))
  GROUP BY symbol, make_timestamp("timestamp" * 1000)),
a AS (SELECT m.mention_id, m.asset, m.label, m.t0, t.ts AS s0, t.price AS p0 FROM m ASOF LEFT JOIN t ON m.symbol = t.symbol AND m.t0 >= t.ts),
b AS (SELECT m.mention_id, t.ts AS s1, t.price AS p1 FROM m ASOF LEFT JOIN t ON m.symbol = t.symbol AND m.t1 >= t.ts),
f AS (SELECT *, s0 >= t0 - INTERVAL 3600 SECOND AND s1 > t0 AS fresh FROM a JOIN b USING (mention_id)),
c AS (SELECT asset, label, s0 IS NOT NULL AND NOT fresh AS stale, CASE WHEN fresh AND p0 <> 0 THEN (p1 - p0) / p0 * 100.0 END AS change_pct FROM f)
SELECT asset, label, count(*) AS mention_count, count(change_pct) AS priced_count,
       count(*) FILTER (WHERE stale) AS stale_count, avg(change_pct) AS mean_change_pct
FROM c GROUP BY asset, label
