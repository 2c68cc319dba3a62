-- Cells exactly equal to the two characters "" per column of the news archive.
SELECT column_name, empty_count FROM (
  SELECT count_if(article_id = '""') AS article_id, count_if(provider = '""') AS provider,
         count_if("day" = '""') AS "day", count_if(title = '""') AS title,
         count_if(content = '""') AS content, count_if(language = '""') AS language,
         count_if(url = '""') AS url, CAST(0 AS BIGINT) AS "timestamp"
  FROM news_articles) UNPIVOT (empty_count FOR column_name IN (article_id, provider, "day", title, content, language, url, "timestamp"))
