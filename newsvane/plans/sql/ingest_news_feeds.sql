-- uses: parsed_payloads
SELECT source, article ->> 'title' AS title, article ->> 'url' AS url, date
FROM (SELECT source, date, unnest(articles) AS article FROM parsed_payloads)
WHERE title <> ''
QUALIFY row_number() OVER (
    PARTITION BY title, url ORDER BY date, list_position(['NewsAPI', 'GNews', 'Mediastack'], source)
) = 1
