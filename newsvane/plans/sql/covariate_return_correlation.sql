-- uses: build_labeled_features
WITH series AS (
    SELECT *, unnest([0, 1, 5]) AS lag_rows
    FROM (SELECT date, symbol, ret_1d,
                 unnest(['vader_compound', 'strait_tension', 'border_tension']) AS covariate,
                 unnest([vader_compound, strait_tension, border_tension]) AS value
          FROM build_labeled_features)
), pairs AS (
    SELECT *, lag(value, lag_rows) OVER (PARTITION BY symbol, covariate, lag_rows ORDER BY date) AS x
    FROM series
)
SELECT symbol, covariate, lag_rows, count(x + ret_1d) AS n_pairs,
       if(isfinite(corr(x, ret_1d)), corr(x, ret_1d), NULL) AS correlation
FROM pairs
GROUP BY ALL
