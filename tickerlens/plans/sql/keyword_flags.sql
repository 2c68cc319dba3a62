-- One case-sensitive substring flag per streaming keyword.
SELECT article_id, contains(content, 'BTC') AS has_btc, contains(content, 'bitcoin') AS has_bitcoin_lower,
       contains(content, 'Bitcoin') AS has_bitcoin, contains(content, 'ETH') AS has_eth,
       contains(content, 'Ethereum') AS has_ethereum, contains(content, 'ether') AS has_ether
FROM news_articles
