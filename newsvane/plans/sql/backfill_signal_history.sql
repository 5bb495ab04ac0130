-- uses: build_labeled_features
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM forest_trees
), inputs AS (
    SELECT date, symbol, feature, value
    FROM (UNPIVOT build_labeled_features
          ON COLUMNS(* EXCLUDE (date, symbol, finbert_sentiment, target_label))
          INTO NAME feature VALUE value)
    UNION ALL
    SELECT date, symbol, 'sym_' || symbol, 1 FROM build_labeled_features
), walk(date, symbol, tree_id, node) AS (
    SELECT date, symbol, unnest((SELECT list(tree_id) FROM forest_trees)), 0
    FROM build_labeled_features
    UNION ALL
    SELECT date, symbol, tree_id, if(coalesce(value, 0) <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) LEFT JOIN inputs USING (date, symbol, feature)
    WHERE feature IS NOT NULL
), scored AS (
    SELECT date, symbol, avg(up_share) AS p_up
    FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY ALL
)
SELECT date, symbol,
       CASE WHEN p_up >= 0.6 THEN 'BUY' WHEN p_up <= 0.4 THEN 'SELL' ELSE 'HOLD' END AS signal,
       p_up, abs(p_up - 0.5) * 2 AS confidence
FROM scored
