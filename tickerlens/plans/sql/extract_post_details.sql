-- Post pages: post time, second title link and first description paragraph.
WITH posts AS (
  SELECT fetch_id, url, fetched_at, CASE WHEN regexp_full_match(trim(CASE WHEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(CASE WHEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END AS post_time,
         list_transform(list_filter(regexp_extract_all(regexp_extract(h, '(?is)<h1\s[^>]*class\s*=\s*["'']?[^"''>]*\bpost-title\b[^>]*>(.*?)(?:</h1\s*>|\z)', 1), '(?is)<a\s[^>]*>'), lambda t: regexp_matches(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)')), lambda t: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&'))[2] AS article_url,
         list_transform(list_transform(string_split_regex(regexp_extract(h, '(?is)<div\s[^>]*class\s*=\s*["'']?[^"''>]*\bdescription-body\b[^>]*>(.*?)(?:</div\s*>|\z)', 1), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')) AS dparas
  FROM (SELECT fetch_id, url, fetched_at, regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g') AS h FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL AND lower(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1)) = 'board.postboard.example'))
SELECT fetch_id, url, post_time, article_url, dparas[1] AS description FROM posts WHERE len(dparas) > 0
