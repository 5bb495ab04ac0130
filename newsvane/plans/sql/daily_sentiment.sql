-- uses: score_headlines
SELECT date, count(*) AS n_headlines, avg(vader_compound) AS vader_compound,
       first(finbert_sentiment ORDER BY n_alike DESC, finbert_sentiment) AS finbert_sentiment
FROM (SELECT *, count(*) OVER (PARTITION BY date, finbert_sentiment) AS n_alike FROM score_headlines)
WHERE date IS NOT NULL
GROUP BY date
