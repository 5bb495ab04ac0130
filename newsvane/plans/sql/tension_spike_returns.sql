-- uses: finite_tension, forward_returns
WITH spikes AS (
    SELECT date
    FROM (SELECT date, avg(strait_tension) AS level FROM finite_tension
          WHERE date IS NOT NULL GROUP BY date)
    WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(level) OVER w >= 10 AND level - max(level) OVER w > 1e-9
), bases AS (
    SELECT (SELECT max(date) FROM price_panel WHERE date < spikes.date) AS base FROM spikes
)
SELECT symbol, horizon, count(move) AS n_spikes, avg(move) AS mean_return, min(move) AS worst_return
FROM (SELECT *, if(base IS NOT NULL, fwd_return, NULL) AS move
      FROM forward_returns LEFT JOIN bases ON base = date)
GROUP BY ALL
