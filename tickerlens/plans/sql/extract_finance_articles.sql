-- Finance-portal article pages with their first <time datetime> and paragraph text.
WITH p AS (
  SELECT fetch_id, url, CASE WHEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) <> '' THEN replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(CASE WHEN length(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(CASE WHEN length(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)) >= 2 AND ((starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '"')) OR (starts_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), '''') AND ends_with(regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1), ''''))) THEN regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1)[2:-2] ELSE regexp_extract(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<time\s(?:[^>]*\s)?datetime\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&') END AS dt, list_transform(list_transform(string_split_regex(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g'), '(?i)<p(?:\s[^>]*)?>')[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')), lambda y: replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)), replace(replace(replace(replace(regexp_replace(y, '</?[A-Za-z][^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))), '&amp;', '&')) AS paras
  FROM web_pages
  WHERE http_status = 200 AND html IS NOT NULL AND contains(lower(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1)), 'finance.marketdesk'))
SELECT fetch_id, url, CASE WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(dt), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END AS "timestamp", array_to_string(paras, ' ') AS content
FROM p WHERE len(paras) > 0 AND CASE WHEN regexp_full_match(trim(dt), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z') THEN CAST(strptime(replace(replace(trim(dt), 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END IS NOT NULL
