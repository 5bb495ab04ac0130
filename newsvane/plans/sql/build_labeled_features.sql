-- uses: daily_sentiment, finite_tension, market_features, threshold_labels
SELECT p.*, vader_compound, finbert_sentiment, strait_tension, border_tension, cloud_cover,
       ret_1d, ret_5d, ma_5d, ma_20d, vol_10d,
       CASE WHEN fwd_return > 0 THEN 'BUY' WHEN fwd_return <= 0 THEN 'SELL' END AS target_label
FROM price_panel p
JOIN market_features USING (date, symbol)
JOIN threshold_labels USING (date, symbol)
LEFT JOIN daily_sentiment USING (date)
LEFT JOIN (SELECT date, avg(COLUMNS(* EXCLUDE (date))) FROM finite_tension GROUP BY date) USING (date)
