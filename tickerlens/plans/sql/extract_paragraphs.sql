-- Paragraph text per page: split at <p> start tags, cut each piece at its first
-- terminator, drop tags, decode entities (&amp; last), join with one space.
WITH clean AS (
  SELECT fetch_id, url,
         regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)', '', 'g') AS h
  FROM web_pages WHERE html IS NOT NULL),
pieces AS (
  SELECT fetch_id, url, string_split_regex(h, '(?i)<p(?:\s[^>]*)?>') AS parts FROM clean),
paras AS (
  SELECT fetch_id, url,
         list_transform(parts[2:], lambda x: regexp_replace(x, '(?is)(?:</p\s*>|</(?:div|article|section|aside|main|body|html)\s*>).*$', '')) AS raw
  FROM pieces),
texts AS (
  SELECT fetch_id, url,
         list_transform(raw, lambda x: regexp_replace(x, '</?[A-Za-z][^>]*>', '', 'g')) AS t
  FROM paras),
decoded AS (
  SELECT fetch_id, url,
         list_transform(t, lambda x:
           replace(
             list_reduce(
               regexp_extract_all(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'),
               lambda acc, e: replace(acc, e, chr(CASE WHEN e[3] IN ('x', 'X') THEN CAST(('0x' || e[4:-2]) AS INTEGER) ELSE CAST(e[3:-2] AS INTEGER) END)),
               replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160))),
             '&amp;', '&')) AS t
  FROM texts)
SELECT fetch_id, url, array_to_string(t, ' ') AS text FROM decoded
