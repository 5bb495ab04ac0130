-- uses: title_tokens
WITH entries AS (
    SELECT *, if(kind = 'degree', valence, 0) AS degree,
           if(kind = 'negation', -0.74, 1)::DOUBLE AS negation,
           min(place) FILTER (token = 'but') OVER (PARTITION BY title) AS contrast
    FROM title_tokens LEFT JOIN sentiment_lexicon USING (token)
), words AS (
    SELECT title, kind,
           (valence + sign(valence) * (
               if(regexp_matches(title, '\p{Ll}') AND NOT regexp_matches(written, '\p{Ll}'), 0.733, 0)
               + lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w
               + 0.9 * lag(degree, 3, 0) OVER w))
           * lag(negation, 1, 1) OVER w * lag(negation, 2, 1) OVER w * lag(negation, 3, 1) OVER w
           * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS value
    FROM entries
    WINDOW w AS (PARTITION BY title ORDER BY place)
), sums AS (
    SELECT title, coalesce(sum(value) FILTER (kind = 'word'), 0) AS total,
           least(len(regexp_extract_all(title, '!')), 4) AS marks,
           if(abs(total) > 1e-9, total + sign(total) * 0.292 * marks, 0) AS s
    FROM words
    GROUP BY title
)
SELECT title, round(s / sqrt(s * s + 15), 4) AS vader_compound FROM sums
