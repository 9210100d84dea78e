-- uses: best_profit_price, workspace_best_prices, current_price
WITH dashboard AS (
    SELECT user_id, marketplace, sku, 'revenue' AS goal, best_revenue_price AS dashboard_price FROM best_revenue_price
    UNION ALL SELECT user_id, marketplace, sku, 'profit', best_profit_price FROM best_profit_price
), workspace AS (
    SELECT user_id, marketplace, sku, 'revenue' AS goal, best_revenue_price AS workspace_price
    FROM workspace_best_prices
    UNION ALL SELECT user_id, marketplace, sku, 'profit', best_profit_price FROM workspace_best_prices
), paired AS (FROM dashboard FULL JOIN workspace USING (user_id, marketplace, sku, goal))
SELECT user_id, marketplace, sku, goal, current_price, dashboard_price, workspace_price,
       (workspace_price - dashboard_price)::DECIMAL(12, 2) AS price_gap,
       CASE WHEN workspace_price IS NULL THEN 'dashboard_only' WHEN dashboard_price IS NULL THEN 'workspace_only'
            WHEN price_gap = 0 THEN 'same_price'
            WHEN least(dashboard_price, workspace_price) < current_price
                 AND greatest(dashboard_price, workspace_price) > current_price THEN 'opposite'
            ELSE 'compatible' END AS agreement
FROM paired LEFT JOIN current_price USING (user_id, marketplace, sku)
