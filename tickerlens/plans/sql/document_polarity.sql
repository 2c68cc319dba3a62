-- Mean weight of the known words of each article, 0 if none, and its sign label.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
k AS (
  SELECT article_id,
         list_filter(list_transform(regexp_extract_all(lower(content), '[a-z]+'), lambda t: CAST(lex.m[t] AS DOUBLE)),
                     lambda w: w IS NOT NULL) AS w
  FROM news_articles, lex),
p AS (
  SELECT article_id, CASE WHEN len(w) > 0 THEN list_reduce(w, lambda acc, x: acc + x, 0.0) / len(w) ELSE 0.0 END AS polarity
  FROM k)
SELECT article_id, coalesce(polarity, 0.0) AS polarity,
       CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM p
