-- uses: marketplace_summary, workspace_summary, daily_dynamics, price_ranks
SELECT user_id, marketplace, sku, page.current_price, page.best_profit_price, product.revenue_opportunity_60d,
       storefront.revenue_opportunity_60d AS marketplace_opportunity_60d, price_points, top_revenue_price,
       chart_days, last_date, last_revenue
FROM workspace_summary page
LEFT JOIN product_opportunities product USING (user_id, marketplace, sku)
LEFT JOIN marketplace_summary storefront USING (user_id, marketplace)
JOIN (
    SELECT user_id, marketplace, sku, count(*) AS price_points, arg_min(price, revenue_rank) AS top_revenue_price
    FROM price_ranks GROUP BY ALL
) USING (user_id, marketplace, sku)
JOIN (
    SELECT user_id, marketplace, sku, count(*) AS chart_days, max(order_date) AS last_date,
           arg_max(revenue, order_date) AS last_revenue
    FROM daily_dynamics GROUP BY ALL
) USING (user_id, marketplace, sku)
