-- uses: training_set
WITH counted AS (
    SELECT *, count(*) OVER () AS n FROM training_set WHERE split = 'train'
)
SELECT fold, date, symbol, position,
       if(position < n - (3 - fold) * (n // 4), 'train', 'validate') AS role, label
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM counted)
WHERE position < n - (2 - fold) * (n // 4)
