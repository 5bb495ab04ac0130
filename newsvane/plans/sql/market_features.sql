-- uses: price_panel
WITH returns AS (
    SELECT date, symbol, adj_close,
           adj_close / nullif(lag(adj_close, 1) OVER w, 0) - 1 AS ret_1d,
           adj_close / nullif(lag(adj_close, 5) OVER w, 0) - 1 AS ret_5d,
           avg(adj_close) OVER (w ROWS 4 PRECEDING) AS ma_5d,
           avg(adj_close) OVER (w ROWS 19 PRECEDING) AS ma_20d
    FROM price_panel
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *, stddev_samp(ret_1d) OVER (PARTITION BY symbol ORDER BY date ROWS 9 PRECEDING) AS vol_10d
FROM returns
