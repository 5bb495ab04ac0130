-- Every line of every price file, split into unquoted fields, with the header of its file.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM price_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), records AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
)
SELECT r.*, [replace(lower(trim(name)), ' ', '_') FOR name IN h.fields] AS header,
       list_has_all(header, ['date', 'symbol', 'adj_close']) AS file_ok
FROM records r JOIN records h ON h.file_id = r.file_id AND h.line_no = 1
