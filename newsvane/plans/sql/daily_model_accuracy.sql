-- uses: signal_outcomes
SELECT model, date, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_right,
       n_right / n_rows AS accuracy
FROM signal_outcomes
GROUP BY model, date
