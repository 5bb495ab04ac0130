-- uses: headline_topics
SELECT headline_id, source, title, url, date, string_agg(topic, ',' ORDER BY topic) AS keywords
FROM headline_topics
WHERE lower(lang) = 'en'
  AND (source <> 'GNews' OR lower(country) = 'us')
  AND (source <> 'NewsAPI' OR topic <> 'china')
GROUP BY ALL
