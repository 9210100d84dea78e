-- uses: workspace_best_prices, current_price
WITH totals AS (
    SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
           max(marketplace_id) AS marketplace_id, sku, max(COLUMNS(['asin', 'currency_code'])), current_price,
           sum(COLUMNS(['orders', 'units']))::BIGINT, sum(revenue)::DECIMAL(24, 2) AS revenue,
           sum(profit_before_ads)::DECIMAL(28, 6) AS profit_before_ads,
           round(fsum(COLUMNS(['ads_spend', 'profit', 'impressions', 'clicks', 'ads_units', 'ads_sales_revenue'])), 7),
           count(*) AS raw_price_points, count(*) FILTER (is_effective_price_point) AS effective_price_points,
           count(*) FILTER (is_modeling_price_point) AS modeling_price_points
    FROM price_insights JOIN current_price USING (user_id, marketplace, sku) GROUP BY ALL
), spans AS (SELECT user_id, marketplace, sku, count(DISTINCT order_date) AS n FROM day_price_sales GROUP BY ALL)
SELECT totals.*, COLUMNS('^best_'), revenue / n AS current_revenue_per_day, profit / n AS current_profit_per_day,
       ads_spend / n AS current_ads_spend_per_day,
       greatest(n * ifnull(best_revenue_per_day, 0) - revenue, 0) AS revenue_opportunity,
       if(profit IS NULL, 0, greatest(n * ifnull(best_profit_per_day, 0) - profit, 0)) AS profit_opportunity,
       ads_spend / nullif(revenue, 0) AS tacos, ads_sales_revenue / nullif(ads_spend, 0) AS roas,
       ads_spend / nullif(ads_sales_revenue, 0) AS acos,
       ['Insufficient', 'Insufficient', 'Limited', 'Strong'][least(modeling_price_points, 3) + 1]
           AS workspace_evidence_label,
       if(raw_price_points > 6, 'High', if(raw_price_points > 2, 'Medium', 'Low')) AS pricing_activity_label
FROM totals
JOIN spans USING (user_id, marketplace, sku)
LEFT JOIN workspace_best_prices USING (user_id, marketplace, sku)
