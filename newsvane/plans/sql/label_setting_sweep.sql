-- uses: forward_returns
SELECT symbol, horizon, threshold_bp,
       count(*) FILTER (fwd_return > threshold_bp / 10000) AS n_buy,
       count(*) FILTER (fwd_return < -threshold_bp / 10000) AS n_sell,
       count(fwd_return) - n_buy - n_sell AS n_band, count(*) - count(fwd_return) AS n_unknown
FROM (SELECT *, unnest([0, 30, 100]) AS threshold_bp FROM forward_returns)
GROUP BY symbol, horizon, threshold_bp
