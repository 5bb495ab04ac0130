-- The tokens of each distinct title, from place 1. A title without any keeps one row.
WITH titles AS (
    SELECT title, regexp_extract_all(title, '[\p{L}\p{Nd}'']+') AS tokens
    FROM (SELECT DISTINCT coalesce(title, '') AS title FROM headline_archive)
)
SELECT title, place, written, lower(written) AS token
FROM (SELECT title, unnest(tokens) AS written, unnest(range(1, greatest(len(tokens), 1) + 1)) AS place
      FROM titles)
