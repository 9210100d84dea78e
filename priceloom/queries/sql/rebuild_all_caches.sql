-- uses: marketplace_summary, workspace_summary, daily_dynamics
SELECT table_name, user_id, marketplace, count(*) AS row_count, sum(revenue)::DECIMAL(24, 2) AS revenue
FROM (
    SELECT 'price_insights' AS table_name, user_id, marketplace, revenue FROM price_insights
    UNION ALL SELECT 'workspace_summary', user_id, marketplace, revenue FROM workspace_summary
    UNION ALL SELECT 'daily_dynamics', user_id, marketplace, revenue FROM daily_dynamics
    UNION ALL SELECT 'product_opportunities', user_id, marketplace, current_revenue_60d FROM product_opportunities
    UNION ALL SELECT 'dashboard_summary', user_id, marketplace, qualified_revenue_60d FROM marketplace_summary
) GROUP BY ALL
