-- uses: company_mentions
WITH gaps AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY symbol ORDER BY published_at) AS gap
    FROM company_mentions
    WHERE published_at IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 6 HOURS)
                  OVER (PARTITION BY symbol ORDER BY published_at) AS burst
    FROM gaps
)
SELECT symbol, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS n_headlines, avg(vader_compound) AS vader_compound
FROM bursts
GROUP BY symbol, burst
HAVING count(*) >= 3
