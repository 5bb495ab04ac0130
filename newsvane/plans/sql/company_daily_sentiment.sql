-- uses: company_mentions
SELECT date, symbol, count(*) AS n_headlines, count(DISTINCT source) AS n_sources,
       avg(vader_compound) AS vader_compound
FROM company_mentions
WHERE date IS NOT NULL
GROUP BY ALL
