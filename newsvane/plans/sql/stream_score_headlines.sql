-- uses: score_headlines
SELECT * EXCLUDE (url) FROM score_headlines
