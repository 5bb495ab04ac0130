WITH entries AS (
    SELECT date, symbol, adj_close[i] AS a, close[i] AS c, open[i] AS o, high[i] AS h, low[i] AS l,
           volume[i] AS v
    FROM (SELECT *, generate_subscripts(tickers, 1) AS i FROM price_downloads)
    JOIN ticker_aliases ON ticker = tickers[i]
    WHERE date >= (SELECT max(date) - 1095 FROM price_downloads)
    QUALIFY row_number() OVER (
        PARTITION BY date, symbol ORDER BY fetched_at DESC, download_id DESC, i DESC) = 1
)
SELECT date, symbol, if(isfinite(a), a, NULL) AS adj_close, if(isfinite(c), c, NULL) AS close,
       if(isfinite(o), o, NULL) AS open, if(isfinite(h), h, NULL) AS high,
       if(isfinite(l), l, NULL) AS low, if(isfinite(v), v, NULL) AS volume
FROM (SELECT unnest((SELECT list(DISTINCT date) FROM entries)) AS date, symbol
      FROM (SELECT DISTINCT symbol FROM entries))
LEFT JOIN entries USING (date, symbol)
