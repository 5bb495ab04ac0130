-- uses: tidy_bars
WITH changes AS (
    SELECT *, [adj_close, close, open, high, low, volume] AS bar
    FROM tidy_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY date, symbol ORDER BY loaded_at, bar_id)
)
SELECT date, symbol, row_number() OVER w AS version, bar_id, adj_close, close, open, high, low,
       volume, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY date, symbol ORDER BY loaded_at, bar_id)
