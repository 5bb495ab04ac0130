-- uses: lexicon_scored_headlines
SELECT DISTINCT * EXCLUDE (word), upper(word) AS symbol
FROM (SELECT *, unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+')) AS word
      FROM lexicon_scored_headlines)
WHERE upper(word) IN (SELECT symbol FROM ticker_aliases)
