-- uses: title_tokens
WITH inputs AS (
    SELECT title, token FROM title_tokens WHERE place <= 512
    UNION ALL
    SELECT title, '[bias]' FROM title_tokens WHERE place = 1
), logits AS (
    SELECT title, coalesce(sum(w_neutral), 0) / 100 AS a, coalesce(sum(w_positive), 0) / 100 AS b,
           coalesce(sum(w_negative), 0) / 100 AS c, greatest(a, b, c) AS peak,
           exp(a - peak) + exp(b - peak) + exp(c - peak) AS total
    FROM inputs LEFT JOIN tone_weights USING (token)
    GROUP BY title
)
SELECT title, exp(a - peak) / total AS p_neutral, exp(b - peak) / total AS p_positive,
       exp(c - peak) / total AS p_negative,
       CASE peak WHEN a THEN 'neutral' WHEN b THEN 'positive' ELSE 'negative' END AS finbert_sentiment
FROM logits
