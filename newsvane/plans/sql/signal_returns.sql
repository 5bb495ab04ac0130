-- uses: signal_outcomes
WITH days AS (
    SELECT model, date, count(*) FILTER (signal <> 'HOLD') AS n_positions,
           coalesce(avg(if(signal = 'BUY', 1, -1) * fwd_return) FILTER (signal <> 'HOLD'), 0)
               AS day_return
    FROM signal_outcomes
    GROUP BY ALL
), grown AS (
    SELECT *, product(1 + day_return) OVER (PARTITION BY model ORDER BY date) AS growth FROM days
)
SELECT *, 1 - growth / greatest(1, max(growth) OVER (PARTITION BY model ORDER BY date)) AS drawdown
FROM grown
