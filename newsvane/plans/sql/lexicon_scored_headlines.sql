-- uses: unique_headlines, lexicon_sentiment
SELECT h.*, s.vader_compound
FROM unique_headlines h JOIN lexicon_sentiment s ON s.title = coalesce(h.title, '')
