-- uses: unique_headlines
SELECT *
FROM (SELECT *, unnest(['china', 'defense', 'military', 'taiwan']) AS topic FROM unique_headlines)
WHERE list_contains(
    regexp_extract_all(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\p{L}\p{Nd}]+'),
    topic)
