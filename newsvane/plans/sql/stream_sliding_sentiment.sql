-- uses: lexicon_scored_headlines
SELECT time_bucket(INTERVAL 6 HOURS, published_at) - to_hours(back) AS window_start,
       count(*) AS n_headlines, count(*) FILTER (vader_compound < 0) AS n_negative,
       avg(vader_compound) AS vader_compound
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM lexicon_scored_headlines)
WHERE landed_at <= published_at + INTERVAL 168 HOURS
GROUP BY ALL
