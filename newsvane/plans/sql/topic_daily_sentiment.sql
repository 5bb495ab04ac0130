-- uses: headline_topics, lexicon_sentiment
SELECT date, topic, count(*) AS n_headlines, count(*) / any_value(n_of_date) AS share,
       avg(vader_compound) AS vader_compound
FROM headline_topics
JOIN lexicon_sentiment USING (title)
JOIN (SELECT date, count(title) AS n_of_date FROM unique_headlines GROUP BY date) USING (date)
GROUP BY date, topic
