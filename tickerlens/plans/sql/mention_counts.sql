-- Articles per asset word, every asset present.
WITH m AS (
  SELECT asset FROM (
    SELECT 'Bitcoin' AS asset, content, title FROM news_articles
    UNION ALL SELECT 'Ethereum', content, title FROM news_articles
    UNION ALL SELECT 'Doge', content, title FROM news_articles)
  WHERE coalesce(regexp_matches(content, '(?i)' || asset), false) OR coalesce(regexp_matches(title, '(?i)' || asset), false))
SELECT a.asset, count(m.asset) AS article_count
FROM (VALUES ('Bitcoin'), ('Ethereum'), ('Doge')) a(asset) LEFT JOIN m ON m.asset = a.asset
GROUP BY a.asset
