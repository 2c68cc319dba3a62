-- NULL cells per column of the news archive.
SELECT column_name, null_count FROM (
  SELECT count(*) - count(article_id) AS article_id, count(*) - count(provider) AS provider,
         count(*) - count("day") AS "day", count(*) - count(title) AS title,
         count(*) - count(content) AS content, count(*) - count(language) AS language,
         count(*) - count(url) AS url, count(*) - count("timestamp") AS "timestamp"
  FROM news_articles) UNPIVOT (null_count FOR column_name IN (article_id, provider, "day", title, content, language, url, "timestamp"))
