-- Each provider response once, with its article list if it has one.
WITH objects AS (
    SELECT DISTINCT payload_id, source, fetched_at::DATE AS date,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM feed_payloads
), lists AS (
    SELECT *, json_extract(body, if(source = 'Mediastack', '$.data', '$.articles')) AS list
    FROM objects
)
SELECT payload_id, source, date, body IS NULL AS is_corrupt,
       CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS articles
FROM lists
