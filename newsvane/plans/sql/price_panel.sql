-- uses: current_bars
SELECT date, symbol, adj_close, close, open, high, low, volume
FROM (SELECT unnest((SELECT list(DISTINCT date) FROM current_bars)) AS date, symbol
      FROM (SELECT DISTINCT symbol FROM current_bars))
LEFT JOIN current_bars USING (date, symbol)
