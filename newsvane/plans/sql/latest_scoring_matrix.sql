-- uses: merge_market_features
WITH vectors AS (
    SELECT date, symbol, avg(coalesce(COLUMNS('^vader_compound$|_tension$'), 0))
    FROM merge_market_features
    WHERE date = (SELECT max(date) FROM merge_market_features)
    GROUP BY date, symbol
), cells AS (
    SELECT date, symbol, feature,
           CASE WHEN starts_with(feature, 'sym_') THEN (feature = 'sym_' || symbol)::DOUBLE
                WHEN feature = 'vader_compound' THEN vader_compound
                WHEN feature = 'strait_tension' THEN strait_tension
                WHEN feature = 'border_tension' THEN border_tension END AS known
    FROM vectors, (SELECT DISTINCT unnest(nodes).feature AS feature FROM forest_trees)
    WHERE feature IS NOT NULL
)
SELECT date, symbol, feature, coalesce(known, 0) AS value, known IS NULL AS is_filled FROM cells
