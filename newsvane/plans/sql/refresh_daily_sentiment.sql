-- uses: daily_sentiment
SELECT date, n_headlines, n_added, vader_compound, finbert_sentiment
FROM daily_sentiment
JOIN (SELECT date, count(*) FILTER (landed_at >= '2024-07-01') AS n_added
      FROM unique_headlines GROUP BY date) USING (date)
