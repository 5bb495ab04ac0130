-- uses: signal_returns
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY date) AS n FROM signal_returns
), weights AS (
    SELECT model, n, symbol, if(signal = 'BUY', 1, -1) / n_positions AS weight
    FROM signal_outcomes JOIN days USING (model, date)
    WHERE signal <> 'HOLD'
), trades AS (
    SELECT model, n, sum(abs(coalesce(weight, 0) - coalesce(held, 0))) AS traded
    FROM weights
    FULL JOIN (SELECT model, n + 1 AS n, symbol, weight AS held FROM weights) USING (model, n, symbol)
    GROUP BY ALL
)
SELECT *, product(1 + net_return) OVER (PARTITION BY model ORDER BY date) AS net_growth
FROM (SELECT model, date, day_return, coalesce(traded, 0) AS turnover,
             day_return - turnover / 1000 AS net_return
      FROM days LEFT JOIN trades USING (model, n))
