-- uses: signals_from_scores
SELECT model, date, signal,
       row_number() OVER (
           PARTITION BY model, date, signal ORDER BY if(signal = 'BUY', -p_up, p_up), symbol
       )::INT AS place,
       symbol, p_up, confidence
FROM signals_from_scores
WHERE signal <> 'HOLD'
QUALIFY place <= 5
