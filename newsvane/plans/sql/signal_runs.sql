-- uses: signals_from_scores
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY model, symbol ORDER BY date)
              - row_number() OVER (PARTITION BY model, symbol, signal ORDER BY date) AS island
    FROM signals_from_scores
)
SELECT model, symbol, min(date) AS start_date, max(date) AS end_date, signal,
       lag(signal) OVER (PARTITION BY model, symbol ORDER BY min(date)) AS previous_signal,
       count(*) AS n_rows, avg(confidence) AS mean_confidence
FROM islands
GROUP BY model, symbol, signal, island
