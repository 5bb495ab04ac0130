-- uses: tidy_bars
SELECT symbol, count(*) AS n_bars, count(*) - count(date) AS n_no_date,
       count(date) - count(DISTINCT date) AS n_superseded, count(*) - count(adj_close) AS n_no_price,
       count(*) FILTER (adj_close <= 0) AS n_not_positive, count(*) FILTER (high < low) AS n_inverted,
       count(*) FILTER (loaded_at::DATE > date) AS n_late,
       min(date) AS first_date, max(date) AS last_date
FROM tidy_bars
GROUP BY symbol
