-- uses: score_headlines
WITH classes AS (
    SELECT * FROM (VALUES ('negative', -1), ('neutral', 0), ('positive', 1)) AS t(name, direction)
), cells AS (
    SELECT s.*, a.name AS lexicon_class, a.direction, b.name AS finbert_sentiment
    FROM (SELECT source, count(*) AS n FROM score_headlines GROUP BY ALL) s, classes a, classes b
)
SELECT c.source, c.lexicon_class, c.finbert_sentiment, count(headline_id) AS n_headlines,
       count(headline_id) / any_value(n) AS share, avg(vader_compound) AS mean_compound
FROM cells c
LEFT JOIN score_headlines h
  ON h.source = c.source AND h.finbert_sentiment = c.finbert_sentiment
 AND sign(h.vader_compound) = c.direction
GROUP BY ALL
