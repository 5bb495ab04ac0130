WITH firsts AS (
    SELECT source, title, url, min(date) AS date
    FROM headline_archive WHERE date IS NOT NULL AND title <> '' GROUP BY ALL
), sizes AS (
    SELECT source, count(*) AS n FROM firsts GROUP BY ALL
), shared AS (
    SELECT a.source, b.source AS other_source, count(*) AS n_shared,
           count(*) FILTER (a.date < b.date) AS n_earlier
    FROM firsts a JOIN firsts b ON a.title = b.title AND a.url IS NOT DISTINCT FROM b.url
    GROUP BY ALL
)
SELECT a.source, b.source AS other_source, a.n AS n_articles, coalesce(s.n_shared, 0) AS n_shared,
       coalesce(s.n_earlier, 0) AS n_earlier,
       coalesce(s.n_shared / (a.n + b.n - s.n_shared), 0) AS jaccard
FROM sizes a
JOIN sizes b ON a.source <> b.source
LEFT JOIN shared s ON s.source = a.source AND s.other_source = b.source
