-- uses: lexicon_scored_headlines, headline_tone
SELECT headline_id, source, t.title, url, date, vader_compound, finbert_sentiment
FROM lexicon_scored_headlines h JOIN headline_tone t ON t.title = coalesce(h.title, '')
