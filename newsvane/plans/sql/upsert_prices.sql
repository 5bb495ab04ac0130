-- uses: current_bars, ingest_price_downloads
WITH versions AS (
    SELECT * EXCLUDE (bar_id), false AS incoming FROM current_bars
    UNION ALL
    SELECT *, true FROM ingest_price_downloads
    WHERE coalesce(adj_close, close, open, high, low, volume) IS NOT NULL
)
SELECT * EXCLUDE (incoming),
       CASE WHEN incoming AND count(*) OVER bar = 1 THEN 'inserted'
            WHEN count(DISTINCT [adj_close, close, open, high, low, volume]) OVER bar = 2 THEN 'updated'
            ELSE 'kept' END AS change
FROM versions
WINDOW bar AS (PARTITION BY date, symbol)
QUALIFY incoming = max(incoming) OVER bar
