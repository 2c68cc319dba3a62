-- Positive and negative articles per asset word (matched ignoring ASCII case).
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
k AS (
  SELECT content, title,
         list_filter(list_transform(regexp_extract_all(lower(content), '[a-z]+'), lambda t: CAST(lex.m[t] AS DOUBLE)),
                     lambda w: w IS NOT NULL) AS w
  FROM news_articles, lex),
p AS (
  SELECT content, title,
         coalesce(CASE WHEN len(w) > 0 THEN list_reduce(w, lambda acc, x: acc + x, 0.0) / len(w) END, 0.0) AS polarity
  FROM k),
m AS (
  SELECT asset, CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS label
  FROM (SELECT 'Bitcoin' AS asset, * FROM p UNION ALL SELECT 'Ethereum', * FROM p UNION ALL SELECT 'Doge', * FROM p)
  WHERE coalesce(regexp_matches(content, '(?i)' || asset), false) OR coalesce(regexp_matches(title, '(?i)' || asset), false))
SELECT asset, label, count(*) AS article_count FROM m WHERE label <> 'neutral' GROUP BY asset, label
