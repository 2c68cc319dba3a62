-- Label of every sentence: sign of the summed lexicon weights of its a-z tokens.
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon)
SELECT article_id,
       list_transform(
         list_transform(regexp_extract_all(content, '[^.!?]*[a-z][^.!?]*'),
           lambda s: list_reduce(list_transform(regexp_extract_all(lower(s), '[a-z]+'),
                                                lambda t: coalesce(CAST(lex.m[t] AS DOUBLE), 0.0)),
                                 lambda acc, x: acc + x, 0.0)),
         lambda sc: CASE WHEN sc > 0 THEN 'positive' WHEN sc < 0 THEN 'negative' ELSE 'neutral' END) AS labels
FROM news_articles, lex
WHERE content IS NOT NULL
