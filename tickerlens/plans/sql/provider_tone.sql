-- Mean document polarity and article counts per provider and UTC day.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
k AS (
  SELECT provider, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS "day",
         list_filter(list_transform(regexp_extract_all(lower(content), '[a-z]+'), lambda t: CAST(lex.m[t] AS DOUBLE)),
                     lambda w: w IS NOT NULL) AS w
  FROM news_articles, lex
  WHERE "timestamp" IS NOT NULL),
p AS (
  SELECT provider, "day",
         coalesce(CASE WHEN len(w) > 0 THEN list_reduce(w, lambda acc, x: acc + x, 0.0) / len(w) END, 0.0) AS polarity
  FROM k)
SELECT provider, "day", count(*) AS article_count, avg(polarity) AS mean_polarity,
       count_if(polarity > 0) AS positive_count, count_if(polarity < 0) AS negative_count
FROM p GROUP BY provider, "day"
