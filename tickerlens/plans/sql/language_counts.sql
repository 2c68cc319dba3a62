-- Articles per non-NULL language.
SELECT language, count(*) AS article_count FROM news_articles WHERE language IS NOT NULL GROUP BY language
