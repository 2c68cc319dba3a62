-- Bitcoin articles (case-sensitive BTC or Bitcoin) with mention flags.
SELECT article_id, content, make_timestamp("timestamp" * 1000) AS time_stamp,
       true AS mentions_bitcoin,
       coalesce(contains(content, 'ETH') OR contains(content, 'Ethereum'), false) AS mentions_ethereum,
       coalesce(contains(content, 'DOGE') OR contains(content, 'Dogecoin'), false) AS mentions_dogecoin
FROM news_articles
WHERE contains(content, 'BTC') OR contains(content, 'Bitcoin')
