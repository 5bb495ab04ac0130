WITH trimmed AS (
    SELECT label_id, regexp_replace(
        COLUMNS('^(date|symbol|label)$'), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM trade_labels
), entries AS (
    SELECT try_cast(regexp_extract(date, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS date,
           upper(symbol) AS symbol, label_id, lower(label) AS word
    FROM trimmed
)
SELECT date, symbol, label_id,
       CASE WHEN word IN ('buy', 'long', 'up', 'positive', 'bull', 'increase', '1', 'true') THEN 1
            WHEN word IN ('sell', 'short', 'down', 'negative', 'bear', 'decrease', '0', 'false') THEN 0
       END AS label
FROM entries
WHERE date IS NOT NULL AND symbol <> ''
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY label_id) = 1
