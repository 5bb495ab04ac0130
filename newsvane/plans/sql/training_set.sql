-- uses: build_labeled_features
WITH numbered AS (
    SELECT date, symbol, coalesce(COLUMNS('^vader_compound$|_tension$|^(ret|vol|ma)_'), 0),
           (target_label = 'BUY')::INT AS label,
           row_number() OVER (ORDER BY date, symbol) - 1 AS position,
           if(position < floor(0.8::DOUBLE * count(*) OVER ()), 'train', 'test') AS split
    FROM build_labeled_features
    WHERE target_label IS NOT NULL
)
SELECT *, CASE WHEN split = 'train' THEN
              count(*) OVER part
              / (count(DISTINCT label) OVER part * count(*) OVER (PARTITION BY split, label))
          END AS weight
FROM numbered
WINDOW part AS (PARTITION BY split)
