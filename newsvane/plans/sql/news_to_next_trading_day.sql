-- uses: lexicon_scored_headlines, price_panel
WITH days AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous
    FROM (SELECT DISTINCT date FROM price_panel)
)
SELECT d.date, count(headline_id) AS n_headlines, count(*) FILTER (h.date < d.date) AS n_carried,
       avg(vader_compound) AS vader_compound
FROM days d
LEFT JOIN lexicon_scored_headlines h
  ON h.date <= d.date AND h.date > coalesce(d.previous, DATE '-infinity')
GROUP BY d.date
