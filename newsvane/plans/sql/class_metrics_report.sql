-- uses: signal_outcomes
WITH classes AS (
    SELECT model, c::VARCHAR AS scope,
           coalesce(avg((label = c)::INT) FILTER (prediction = c), 0) AS precision,
           coalesce(avg((prediction = c)::INT) FILTER (label = c), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (label = c) AS support, avg((label = prediction)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS c FROM signal_outcomes)
    GROUP BY model, c
    HAVING bool_or(c IN (label, prediction))
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
