-- uses: price_file_lines
WITH cells AS (
    SELECT file_id, file_ok, place::INT AS place, header[place] AS column_name,
           if(line_no > 1, fields[place], NULL) AS value,
           value IN ('', 'NA', 'NaN', 'null', 'None') AS missing
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM price_file_lines)
    WHERE line <> '' AND len(fields) = len(header)
)
SELECT file_id, place, column_name,
       CASE WHEN column_name = 'symbol' THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?\d+')) FILTER (NOT missing) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) FILTER (NOT missing) THEN 'double'
            WHEN bool_or(NOT missing) THEN 'string' END AS inferred_type,
       count(*) FILTER (NOT missing) AS n_values, count(*) FILTER (missing) AS n_missing, file_ok
FROM cells
GROUP BY file_id, place, column_name, file_ok
