-- uses: unique_headlines
SELECT headline_id, source, coalesce(title, '') AS title, nullif(url, '') AS url, date
FROM unique_headlines
