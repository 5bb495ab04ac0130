-- Each bar once, with a normalised symbol (null if blank) and only finite values.
SELECT DISTINCT bar_id, date, loaded_at,
       nullif(upper(regexp_replace(
           symbol, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')), '') AS symbol,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       if(isfinite(close), close, NULL) AS close, if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
       if(isfinite(volume), volume, NULL) AS volume
FROM price_bars
