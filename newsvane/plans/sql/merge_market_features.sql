-- uses: price_panel, daily_sentiment, finite_tension
SELECT * EXCLUDE (n_headlines)
FROM price_panel LEFT JOIN daily_sentiment USING (date) LEFT JOIN finite_tension USING (date)
