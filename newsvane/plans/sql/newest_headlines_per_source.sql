-- uses: unique_headlines
SELECT source, date,
       row_number() OVER (
           PARTITION BY source, date ORDER BY published_at DESC NULLS LAST, headline_id
       )::INT AS place,
       headline_id, title, url
FROM unique_headlines
WHERE date IS NOT NULL AND title <> ''
QUALIFY place <= 20
