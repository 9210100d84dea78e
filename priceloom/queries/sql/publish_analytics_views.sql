-- uses: daily_sku_performance, lifetime_price_points, marketplace_summary, workspace_summary, ad_opportunities
SELECT 'order_economics' AS view_name, count(*) AS row_count, count(DISTINCT user_id) AS users FROM order_economics
UNION ALL SELECT 'daily_ads', count(*), count(DISTINCT user_id) FROM daily_ads
UNION ALL SELECT 'daily_sales_ads_fact', count(*), count(DISTINCT user_id) FROM daily_sales_ads_fact
UNION ALL SELECT 'sku_ad_contribution', count(*), count(DISTINCT user_id) FROM sku_ad_contribution
UNION ALL SELECT 'orders_with_ads', count(*), count(DISTINCT user_id) FROM orders_with_ads
UNION ALL SELECT 'daily_sku_performance', count(*), count(DISTINCT user_id) FROM daily_sku_performance
UNION ALL SELECT 'lifetime_price_points', count(*), count(DISTINCT user_id) FROM lifetime_price_points
UNION ALL SELECT 'marketplace_metrics', count(*), count(DISTINCT user_id) FROM marketplace_metrics
UNION ALL SELECT 'sku_price_points', count(*), count(DISTINCT user_id) FROM sku_price_points
UNION ALL SELECT 'sku_pricing_scores', count(*), count(DISTINCT user_id) FROM sku_pricing_scores
UNION ALL SELECT 'price_candidates', count(*), count(DISTINCT user_id) FROM price_candidates
UNION ALL SELECT 'revenue_opportunities', count(*), count(DISTINCT user_id) FROM revenue_opportunities
UNION ALL SELECT 'profit_opportunities', count(*), count(DISTINCT user_id) FROM profit_opportunities
UNION ALL SELECT 'product_opportunities', count(*), count(DISTINCT user_id) FROM product_opportunities
UNION ALL SELECT 'dashboard_summary', count(*), count(DISTINCT user_id) FROM marketplace_summary
UNION ALL SELECT 'day_price_sales', count(*), count(DISTINCT user_id) FROM day_price_sales
UNION ALL SELECT 'allocate_ads', count(*), count(DISTINCT user_id) FROM allocate_ads
UNION ALL SELECT 'price_insights', count(*), count(DISTINCT user_id) FROM price_insights
UNION ALL SELECT 'workspace_candidates', count(*), count(DISTINCT user_id) FROM workspace_candidates
UNION ALL SELECT 'workspace_summary', count(*), count(DISTINCT user_id) FROM workspace_summary
UNION ALL SELECT 'ad_signals', count(*), count(DISTINCT user_id) FROM ad_signals
UNION ALL SELECT 'ad_opportunities', count(*), count(DISTINCT user_id) FROM ad_opportunities
