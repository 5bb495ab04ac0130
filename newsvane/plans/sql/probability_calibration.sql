-- uses: signal_outcomes
SELECT model, bin, count(label) AS n_rows, avg(p_up) AS mean_p_up, avg(label) AS up_rate
FROM (SELECT model, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT model FROM signal_outcomes))
LEFT JOIN (SELECT *, least(floor(p_up * 10), 9)::INT AS bin FROM signal_outcomes) USING (model, bin)
GROUP BY ALL
