-- All archived articles.
SELECT count(*) AS article_count FROM news_articles
