SELECT model, date, symbol, score AS p_up, (score > 0.5)::INT AS prediction,
       CASE WHEN score >= 0.6 THEN 'BUY' WHEN score <= 0.4 THEN 'SELL' ELSE 'HOLD' END AS signal,
       abs(score - 0.5) * 2 AS confidence
FROM score_log
QUALIFY score BETWEEN 0 AND 1
    AND row_number() OVER (PARTITION BY model, date, symbol ORDER BY scored_at DESC, score_id DESC) = 1
