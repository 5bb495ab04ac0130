-- uses: price_panel
WITH labeled AS (
    SELECT date, symbol, lead(date, 5) OVER w AS label_date
    FROM price_panel
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
    QUALIFY adj_close <> 0 AND lead(adj_close, 5) OVER w IS NOT NULL
), cut AS (
    SELECT date FROM labeled
    QUALIFY row_number() OVER (ORDER BY date) - 1 = floor(0.8::DOUBLE * count(*) OVER ())
)
SELECT *, CASE WHEN date >= (FROM cut) THEN 'test'
               WHEN label_date >= (FROM cut) THEN 'purged'
               ELSE 'train' END AS split
FROM labeled
