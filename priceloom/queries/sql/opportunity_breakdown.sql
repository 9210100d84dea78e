-- uses: revenue_opportunities
SELECT user_id, marketplace, sku, days_with_data, current_revenue_60d, revenue_opportunity_60d,
       (60 - days_with_data) * current_revenue_60d / days_with_data AS availability_effect,
       best_modeled_revenue_60d - current_revenue_60d - availability_effect AS price_effect,
       best_revenue_price < min_modeling_price OR best_revenue_price > max_modeling_price AS extrapolated,
       demand_slope > 1e-6 AS rising_demand
FROM revenue_opportunities WHERE revenue_opportunity_method = 'model_based'
