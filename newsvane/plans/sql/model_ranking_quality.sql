-- uses: signal_outcomes
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, month ORDER BY p_up)
              + (count(*) OVER (PARTITION BY model, month, p_up) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest([date_trunc('month', date)::DATE, NULL]) AS month FROM signal_outcomes)
)
SELECT model, month, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_up,
       (sum(mid_rank * label) - n_up * (n_up + 1) / 2) / nullif(n_up * (n_rows - n_up), 0) AS roc_area,
       avg((p_up - label) ** 2) AS brier
FROM ranked
GROUP BY model, month
