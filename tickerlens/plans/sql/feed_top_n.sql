-- Per provider and UTC day, the 100 newest distinct URLs.
WITH v AS (
  SELECT response_id, provider, body,
         coalesce(json_valid(body), false) AS valid,
         CASE provider WHEN 'digest' THEN '$.Data' WHEN 'sentimentfeed' THEN '$.feed'
                       WHEN 'headlines' THEN '$.articles' WHEN 'postboard' THEN '$.results' END AS list_path,
         http_status
  FROM feed_responses),
o AS (SELECT *, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS is_object FROM v),
ok AS (
  SELECT * FROM o
  WHERE http_status = 200 AND is_object
    AND json_array_length(CASE WHEN is_object AND json_type(CASE WHEN is_object THEN body END, list_path) = 'ARRAY' THEN body END, list_path) > 0),
page_text AS (
  SELECT url, array_to_string(list_transform(list_transform(string_split_regex(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')), ' ') AS content
  FROM (SELECT url, arg_max(html, (fetched_at, fetch_id)) AS html FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL GROUP BY url)),
posts AS (
  SELECT fetch_id, url, fetched_at, CASE WHEN regexp_full_match(trim(CASE WHEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(CASE WHEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(h, '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END AS post_time,
         list_transform(list_filter(regexp_extract_all(regexp_extract(h, '(?is)<h1\s[^>]*class\s*=\s*["'']?[^"''>]*\bpost-title\b[^>]*>(.*?)(?:</h1\s*>|\z)', 1), '(?is)<a\s[^>]*>'), lambda t: regexp_matches(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)')), lambda t: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&'))[2] AS article_url,
         list_transform(list_transform(string_split_regex(regexp_extract(h, '(?is)<div\s[^>]*class\s*=\s*["'']?[^"''>]*\bdescription-body\b[^>]*>(.*?)(?:</div\s*>|\z)', 1), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')) AS dparas
  FROM (SELECT fetch_id, url, fetched_at, regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g') AS h FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL AND lower(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1)) = 'board.postboard.example')),
pb_items AS (
  SELECT response_id, unnest(from_json(body, '{"results": [{"id": "VARCHAR", "title": "VARCHAR", "url": "VARCHAR", "created_at": "VARCHAR", "currencies": [{"code": "VARCHAR"}]}]}').results) AS it
  FROM ok WHERE provider = 'postboard'),
latest_post AS (
  SELECT url, arg_max(post_time, (fetched_at, fetch_id)) AS post_time, arg_max(article_url, (fetched_at, fetch_id)) AS article_url,
         arg_max(dparas[1], (fetched_at, fetch_id)) AS description
  FROM posts WHERE len(dparas) > 0 GROUP BY url),
postboard AS (
  SELECT i.response_id, i.it.title AS title, i.it.created_at AS "timestamp", TRY_CAST(i.it.id AS BIGINT) AS id,
         lp.article_url AS url, coalesce(array_to_string(list_transform(i.it.currencies, lambda c: c.code || ' '), ''), '') AS crypto,
         lp.description AS content_partial, coalesce(pt.content, '') AS content,
         epoch_us(lp.post_time) / 1e6 AS publish_timestamp
  FROM pb_items i JOIN latest_post lp ON lp.url = i.it.url
  LEFT JOIN page_text pt ON pt.url = lp.article_url
  WHERE i.it.url IS NOT NULL),
fin AS (
  SELECT fetch_id, url, fetched_at, CASE WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(dt), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END AS ts, array_to_string(paras, ' ') AS content
  FROM (SELECT fetch_id, url, fetched_at, CASE WHEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END AS dt, list_transform(list_transform(string_split_regex(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')) AS paras
        FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL AND contains(lower(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1)), 'finance.marketdesk'))
  WHERE len(paras) > 0 AND CASE WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(dt), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END IS NOT NULL),
links AS (
  SELECT DISTINCT term, split_part(href[strpos(href, 'https://'):], '&', 1) AS url
  FROM (SELECT CASE WHEN regexp_matches(url, '[?&]q=') THEN regexp_extract(url, '[?&]q=([^&#]*)', 1) END AS term,
               unnest(list_transform(list_filter(regexp_extract_all(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<a\s[^>]*>'), lambda t: regexp_matches(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)')), lambda t: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(t, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&'))) AS href
        FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL AND lower(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1)) = 'search.findit.example')
  WHERE contains(href, 'https://') AND NOT contains(href, 'maps') AND NOT contains(href, 'policies')
    AND NOT contains(href, 'preferences') AND NOT contains(href, 'accounts') AND NOT contains(href, 'support')),
search AS (
  SELECT l.term AS currency, l.url, f.ts AS "timestamp", f.content
  FROM links l JOIN (SELECT url, arg_max(ts, (fetched_at, fetch_id)) AS ts, arg_max(content, (fetched_at, fetch_id)) AS content
                     FROM fin GROUP BY url) f ON f.url = l.url
  WHERE contains(lower(regexp_extract(l.url, '^[A-Za-z]+://([^/?#:]*)', 1)), 'finance.marketdesk')),
digest AS (
  SELECT it.url AS url, it.title AS title, make_timestamp(it.published_on * 1000000) AS published_at, coalesce(p.content, '') AS content
  FROM (SELECT unnest(from_json(body, '{"Data": [{"url": "VARCHAR", "published_on": "BIGINT", "title": "VARCHAR"}]}').Data) AS it FROM ok WHERE provider = 'digest')
  LEFT JOIN page_text p ON p.url = it.url
  WHERE it.url IS NOT NULL AND it.published_on > 0),
sfeed AS (
  SELECT it.url AS url, it.title AS title,
         CASE WHEN regexp_full_match(trim(it.time_published), '[0-9]{8}T[0-9]{6}') THEN CAST(strptime(trim(it.time_published), '%Y%m%dT%H%M%S') AS TIMESTAMP) END AS published_at,
         coalesce(p.content, '') AS content
  FROM (SELECT unnest(from_json(body, '{"feed": [{"url": "VARCHAR", "title": "VARCHAR", "time_published": "VARCHAR"}]}').feed) AS it FROM ok WHERE provider = 'sentimentfeed')
  LEFT JOIN page_text p ON p.url = it.url
  WHERE it.url IS NOT NULL),
headl AS (
  SELECT it.url AS url, it.title AS title, CASE WHEN regexp_full_match(trim(it.publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(it.publishedAt), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END AS published_at, coalesce(p.content, '') AS content
  FROM (SELECT unnest(from_json(body, '{"articles": [{"url": "VARCHAR", "title": "VARCHAR", "publishedAt": "VARCHAR"}]}').articles) AS it FROM ok WHERE provider = 'headlines')
  LEFT JOIN page_text p ON p.url = it.url
  WHERE it.url IS NOT NULL),
merged AS (
  SELECT 'digest' AS provider, url, title, published_at, content FROM digest
  UNION ALL SELECT 'sentimentfeed', url, title, published_at, content FROM sfeed
  UNION ALL SELECT 'headlines', url, title, published_at, content FROM headl
  UNION ALL SELECT 'postboard', url, title, CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim("timestamp"), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END, content FROM postboard
  UNION ALL SELECT 'searchscrape', url, CAST(NULL AS VARCHAR), "timestamp", content FROM search)
SELECT provider, day, CAST(rank AS INTEGER) AS rank, url, published_at FROM (
  SELECT provider, CAST(published_at AS DATE) AS day, url, published_at,
         row_number() OVER (PARTITION BY provider, CAST(published_at AS DATE) ORDER BY published_at DESC, url ASC NULLS LAST) AS rank
  FROM (SELECT provider, url, max(published_at) AS published_at FROM merged
        WHERE published_at IS NOT NULL AND provider <> 'searchscrape' GROUP BY provider, url))
WHERE rank <= 100
