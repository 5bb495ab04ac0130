-- uses: market_features
WITH histories AS (
    SELECT date, symbol, list(adj_close) FILTER (adj_close IS NOT NULL) OVER w AS prices,
           list(ret_1d * ret_1d) FILTER (ret_1d IS NOT NULL) OVER w AS squares
    FROM market_features
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol, list_reduce(prices, lambda so_far, p: 2 / 21 * p + 19 / 21 * so_far) AS ema_20d,
       sqrt(list_reduce(squares, lambda so_far, s: 2 / 11 * s + 9 / 11 * so_far)) AS ewm_vol_10d
FROM histories
