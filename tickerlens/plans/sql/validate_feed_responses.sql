-- Status of every stored response: http_error, bad_json, missing_list, empty or ok.
WITH r AS (
  SELECT response_id, provider, http_status, body,
         CASE provider WHEN 'digest' THEN '$.Data' WHEN 'sentimentfeed' THEN '$.feed'
                       WHEN 'headlines' THEN '$.articles' WHEN 'postboard' THEN '$.results' END AS list_path
  FROM feed_responses),
j AS (
  SELECT *, coalesce(json_valid(body), false) AS valid FROM r),
o AS (
  SELECT *, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS is_object FROM j),
l AS (
  SELECT *, json_array_length(CASE WHEN is_object AND json_type(CASE WHEN is_object THEN body END, list_path) = 'ARRAY'
                                   THEN body END, list_path) AS n
  FROM o)
SELECT response_id, provider,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_object THEN 'bad_json'
            WHEN n IS NULL THEN 'missing_list'
            WHEN n = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN http_status = 200 AND is_object AND n IS NOT NULL THEN CAST(n AS INTEGER) END AS item_count
FROM l
