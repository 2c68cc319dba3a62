-- Page text of every URL named by an item of an ok response, '' when unfetched.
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
items AS (
  SELECT unnest(from_json(json_extract(body, list_path), '[{"url": "VARCHAR"}]')).url AS url FROM ok),
page_text AS (
  SELECT url, array_to_string(list_transform(list_transform(string_split_regex(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')), ' ') AS content
  FROM (SELECT url, arg_max(html, (fetched_at, fetch_id)) AS html FROM web_pages
        WHERE http_status = 200 AND html IS NOT NULL GROUP BY url))
SELECT i.url, coalesce(p.content, '') AS content
FROM (SELECT DISTINCT url FROM items WHERE url IS NOT NULL) i LEFT JOIN page_text p ON p.url = i.url
