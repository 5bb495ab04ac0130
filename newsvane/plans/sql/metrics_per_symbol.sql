-- uses: signal_outcomes
WITH classes AS (
    SELECT model, symbol, c, count(*) FILTER (label = c) AS support,
           if(bool_or(c IN (label, prediction)), 0, NULL) AS fallback,
           coalesce(avg((label = c)::INT) FILTER (prediction = c), fallback) AS p,
           coalesce(avg((prediction = c)::INT) FILTER (label = c), fallback) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), fallback) AS f1,
           avg((label = prediction)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS c FROM signal_outcomes)
    GROUP BY model, symbol, c
    HAVING count(*) >= 5
)
SELECT model, symbol, a.support AS support_0, a.p AS precision_0, a.r AS recall_0, a.f1 AS f1_0,
       b.support AS support_1, b.p AS precision_1, b.r AS recall_1, b.f1 AS f1_1, a.accuracy
FROM classes a JOIN classes b USING (model, symbol)
WHERE a.c = 0 AND b.c = 1
