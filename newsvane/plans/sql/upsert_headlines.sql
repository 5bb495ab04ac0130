-- uses: dedup_headline_archive, ingest_news_feeds
SELECT source, title, url, date,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY title, url) = 1 THEN 'inserted'
            ELSE 'updated' END AS change
FROM (SELECT source, title, url, date, false AS incoming FROM dedup_headline_archive
      UNION ALL
      SELECT source, title, url, date, true FROM ingest_news_feeds)
QUALIFY row_number() OVER (
    PARTITION BY title, url
    ORDER BY date NULLS LAST, list_position(['NewsAPI', 'GNews', 'Mediastack'], source), incoming
) = 1
