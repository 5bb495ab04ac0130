-- uses: price_panel
SELECT date, symbol, horizon,
       lead(adj_close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY date)
           / nullif(adj_close, 0) - 1 AS fwd_return
FROM (SELECT *, unnest([1, 5, 10]) AS horizon FROM price_panel)
