-- uses: price_panel
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM price_panel)
), spans AS (
    SELECT p.date, p.symbol, e.date AS seen_date, d.n - e.n AS age
    FROM price_panel p JOIN days d USING (date) JOIN days e ON e.n BETWEEN d.n - 19 AND d.n
), known AS (
    SELECT s.date, s.symbol, age, first(adj_close ORDER BY loaded_at DESC, bar_id DESC) AS p
    FROM spans s
    LEFT JOIN tidy_bars b
      ON b.symbol = s.symbol AND b.date = s.seen_date AND b.loaded_at::DATE <= s.date
    GROUP BY ALL
), returns AS (
    SELECT *, p / nullif(lead(p, 1) OVER w, 0) - 1 AS r1, p / nullif(lead(p, 5) OVER w, 0) - 1 AS r5
    FROM known
    WINDOW w AS (PARTITION BY date, symbol ORDER BY age)
)
SELECT date, symbol, max(p) FILTER (age = 0) AS adj_close, max(r1) FILTER (age = 0) AS ret_1d,
       max(r5) FILTER (age = 0) AS ret_5d, avg(p) FILTER (age < 5) AS ma_5d, avg(p) AS ma_20d,
       stddev_samp(r1) FILTER (age < 10) AS vol_10d
FROM returns
GROUP BY date, symbol
