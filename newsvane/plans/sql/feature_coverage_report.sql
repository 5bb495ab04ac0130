-- uses: build_labeled_features
SELECT feature, date_trunc('month', date)::DATE AS month, count(*) AS n_rows,
       count(*) - count(value) AS n_missing, n_missing / n_rows AS missing_share
FROM build_labeled_features UNPIVOT INCLUDE NULLS (
    value FOR feature IN (
        vader_compound, strait_tension, border_tension, ret_1d, ret_5d, ma_5d, ma_20d, vol_10d))
WHERE adj_close IS NOT NULL
GROUP BY feature, month
