-- Article and asset word pairs, matched in content or title ignoring ASCII case.
SELECT article_id, asset FROM (
  SELECT article_id, 'Bitcoin' AS asset, content, title FROM news_articles
  UNION ALL SELECT article_id, 'Ethereum', content, title FROM news_articles
  UNION ALL SELECT article_id, 'Doge', content, title FROM news_articles)
WHERE coalesce(regexp_matches(content, '(?i)' || asset), false) OR coalesce(regexp_matches(title, '(?i)' || asset), false)
