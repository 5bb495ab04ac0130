-- uses: signal_outcomes
WITH positions AS (
    SELECT *, CASE WHEN p_up >= buy_pct / 100 THEN 1 WHEN p_up <= sell_pct / 100 THEN -1 END AS side
    FROM (SELECT *, unnest([30, 35, 40, 45, 50]) AS sell_pct
          FROM (SELECT *, unnest([50, 55, 60, 65, 70]) AS buy_pct FROM signal_outcomes))
)
SELECT model, buy_pct, sell_pct, count(*) FILTER (side = 1) AS n_buy,
       count(*) FILTER (side = -1) AS n_sell, count(*) - count(side) AS n_hold,
       avg((side = 2 * label - 1)::INT) AS hit_rate, avg(side * fwd_return) AS mean_return
FROM positions
GROUP BY ALL
