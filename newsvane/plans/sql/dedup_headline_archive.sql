-- uses: unique_headlines
SELECT headline_id, source, title, url, date,
       count(*) OVER article AS n_copies, max(date) OVER article AS last_date
FROM unique_headlines
WHERE title <> ''
WINDOW article AS (PARTITION BY title, url)
QUALIFY row_number() OVER (
    PARTITION BY title, url
    ORDER BY date NULLS LAST, list_position(['NewsAPI', 'GNews', 'Mediastack'], source), headline_id
) = 1
