-- uses: price_file_lines
WITH texts AS (
    SELECT file_id, line_no, trim(fields[list_position(header, 'date')]) AS day,
           upper(trim(fields[list_position(header, 'symbol')])) AS symbol,
           [fields[list_position(header, name)]
            FOR name IN ['adj_close', 'close', 'open', 'high', 'low', 'volume']] AS raw
    FROM price_file_lines
    WHERE file_ok AND line_no > 1 AND len(fields) = len(header)
), bars AS (
    SELECT *, try_cast(regexp_extract(day, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS date,
           [try_cast(regexp_extract(x, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR x IN raw] AS v
    FROM texts
)
SELECT file_id, line_no, date, symbol, v[1] AS adj_close, v[2] AS close, v[3] AS open,
       v[4] AS high, v[5] AS low, v[6] AS volume
FROM bars
WHERE date IS NOT NULL AND symbol <> ''
