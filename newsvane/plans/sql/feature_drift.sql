-- uses: training_set
WITH cells AS (
    UNPIVOT training_set ON COLUMNS('^vader_compound$|_tension$|^(ret|vol|ma)_')
    INTO NAME feature VALUE value
), baseline AS (
    SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS spread
    FROM cells WHERE split = 'train' GROUP BY feature
)
SELECT feature, date_trunc('month', date)::DATE AS month, count(*) AS n_rows,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       (avg(value) - any_value(mean)) / any_value(spread) AS shift
FROM cells LEFT JOIN baseline USING (feature)
GROUP BY ALL
