-- Count of each sentence label per Bitcoin article, labels in first-seen order.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
l AS (
  SELECT article_id, list_transform(
         list_transform(regexp_extract_all(content, '[^.!?]*[a-z][^.!?]*'),
           lambda s: list_reduce(list_transform(regexp_extract_all(lower(s), '[a-z]+'),
                                                lambda t: coalesce(CAST(lex.m[t] AS DOUBLE), 0.0)),
                                 lambda acc, x: acc + x, 0.0)),
         lambda sc: CASE WHEN sc > 0 THEN 'positive' WHEN sc < 0 THEN 'negative' ELSE 'neutral' END) AS labels
  FROM news_articles, lex
  WHERE contains(content, 'BTC') OR contains(content, 'Bitcoin'))
SELECT article_id,
       list_transform(
         list_filter(labels, lambda x, i: list_position(labels, x) = i),
         lambda u: {'label': u, 'count': CAST(len(list_filter(labels, lambda y: y = u)) AS INTEGER)}) AS histogram
FROM l
