-- uses: forward_returns
SELECT date, symbol, fwd_return,
       CASE WHEN fwd_return > 0.003 THEN 'BUY' WHEN fwd_return < -0.003 THEN 'SELL' END AS target_label
FROM forward_returns
WHERE horizon = 1
