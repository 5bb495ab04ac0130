-- uses: tidy_bars
SELECT date, symbol, bar_id, adj_close, close, open, high, low, volume
FROM tidy_bars
WHERE date IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY loaded_at DESC, bar_id DESC) = 1
