-- uses: signals_from_scores, threshold_labels
SELECT model, date, symbol, p_up, prediction, signal, fwd_return, (fwd_return > 0)::INT AS label,
       CASE WHEN signal <> 'HOLD' THEN (signal = 'BUY') = (fwd_return > 0) END AS hit
FROM signals_from_scores JOIN threshold_labels USING (date, symbol)
WHERE fwd_return IS NOT NULL
