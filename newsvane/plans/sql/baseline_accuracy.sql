-- uses: training_set
WITH guesses AS (
    SELECT symbol, label,
           unnest(['always_buy', 'train_majority', 'momentum', 'news_mood']) AS rule,
           unnest([true, (SELECT avg(label) >= 0.5 FROM training_set WHERE split = 'train'),
                   ret_1d > 0, vader_compound > 1e-9])::INT AS guess
    FROM training_set
    WHERE split = 'test'
)
SELECT rule, symbol, count(*) AS n_rows, count(*) FILTER (guess = label) AS n_right,
       n_right / n_rows AS accuracy
FROM guesses
GROUP BY GROUPING SETS ((rule, symbol), (rule))
HAVING symbol IS NULL OR count(*) >= 5
