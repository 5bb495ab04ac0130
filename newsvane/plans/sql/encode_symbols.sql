-- uses: current_bars
SELECT *
FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS slot, 'sym_' || symbol AS feature_name
      FROM (SELECT DISTINCT symbol FROM current_bars))
FULL JOIN (SELECT DISTINCT symbol FROM ticker_aliases) USING (symbol)
