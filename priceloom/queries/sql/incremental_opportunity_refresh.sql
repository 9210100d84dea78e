-- uses: product_opportunities
WITH arrivals AS (FROM order_lines WHERE timezone('UTC', imported_at)::DATE > (SELECT today FROM calendar) - 7),
earlier AS (FROM order_lines ANTI JOIN arrivals USING (id)),
was AS (WITH order_lines AS (FROM earlier) FROM (${product_opportunities})),
compared AS (
    SELECT user_id, marketplace, sku, was.sku IS NULL AS added, fresh.sku IS NULL AS gone,
           was.current_revenue_60d AS previous_revenue_60d, fresh.current_revenue_60d, fresh.current_profit_60d,
           fresh.revenue_opportunity_60d, fresh.profit_opportunity_60d
    FROM was FULL JOIN product_opportunities fresh USING (user_id, marketplace, sku)
)
SELECT user_id, marketplace, sku,
       CASE WHEN added THEN 'inserted' WHEN gone THEN 'deleted' WHEN touched THEN 'replaced' ELSE 'kept' END AS outcome,
       COLUMNS('_60d')
FROM compared
LEFT JOIN (SELECT DISTINCT user_id, marketplace, true AS touched FROM arrivals) USING (user_id, marketplace)
