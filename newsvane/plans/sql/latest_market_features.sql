-- uses: market_features
SELECT * FROM market_features
WHERE adj_close IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY symbol)
