-- uses: dashboard_products
SELECT user_id, marketplace, sku, count(*) AS modeling_price_points,
       least(2 * count(*) + 1, 9)::INT AS modeled_candidate_count,
       min(price) AS min_modeling_price, max(price) AS max_modeling_price,
       arg_max(price, ((100 * revenue_at_price)::HUGEINT / days_seen, price)) AS best_observed_price,
       greatest((min(price) + max(price)) / 200, 0.1) AS price_step,
       regr_slope(avg_daily_units_at_price, price) AS demand_slope,
       regr_intercept(avg_daily_units_at_price, price) AS demand_intercept
FROM sku_price_points SEMI JOIN dashboard_products USING (user_id, marketplace, sku)
WHERE is_modeling_price_point
GROUP BY ALL HAVING count(*) >= 2
