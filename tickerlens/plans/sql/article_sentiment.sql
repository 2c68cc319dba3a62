-- Majority sentence label of each Bitcoin article; ties go to the alphabetically first label.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
l AS (
  SELECT article_id, content, "timestamp", list_transform(
         list_transform(regexp_extract_all(content, '[^.!?]*[a-z][^.!?]*'),
           lambda s: list_reduce(list_transform(regexp_extract_all(lower(s), '[a-z]+'),
                                                lambda t: coalesce(CAST(lex.m[t] AS DOUBLE), 0.0)),
                                 lambda acc, x: acc + x, 0.0)),
         lambda sc: CASE WHEN sc > 0 THEN 'positive' WHEN sc < 0 THEN 'negative' ELSE 'neutral' END) AS labels
  FROM news_articles, lex
  WHERE contains(content, 'BTC') OR contains(content, 'Bitcoin'))
SELECT article_id, content AS text, "timestamp",
       (SELECT lbl FROM (VALUES ('negative'), ('neutral'), ('positive')) v(lbl)
        WHERE len(list_filter(labels, lambda x: x = lbl)) > 0
        ORDER BY len(list_filter(labels, lambda x: x = lbl)) DESC, lbl LIMIT 1) AS sentiment
FROM l
