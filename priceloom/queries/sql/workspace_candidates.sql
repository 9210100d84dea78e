-- uses: response_curves
WITH bands AS (
    SELECT *, CASE WHEN greatest(best_observed_revenue_price, best_observed_profit_price) = max_modeling_price
                       THEN 'up'
                   WHEN least(best_observed_revenue_price, best_observed_profit_price) = min_modeling_price
                       THEN 'down'
                   ELSE 'inside' END AS direction
    FROM response_curves
), points AS (FROM price_insights WHERE is_modeling_price_point),
texts AS (
    SELECT user_id, marketplace, sku, max(COLUMNS('seller_connection_id|marketplace_id|asin|currency_code'))
    FROM points GROUP BY ALL
), options AS (
    SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
           'observed' AS candidate_type, price::DECIMAL(12, 2) AS candidate_price,
           avg_daily_units AS units, revenue_per_day AS revenue, ads_spend_per_day AS spend,
           profit_per_day AS profit, price AS source_observed_price
    FROM points
    UNION ALL BY NAME
    SELECT texts.*, 'modeled' AS candidate_type, candidate_price,
           greatest(0, demand_intercept + demand_slope * candidate_price) AS units, candidate_price * units AS revenue,
           greatest(0, ads_intercept + ads_slope * candidate_price) AS spend,
           profit_intercept + profit_slope * candidate_price AS profit
    FROM texts JOIN (${snapped_grid}) USING (user_id, marketplace, sku) JOIN bands USING (user_id, marketplace, sku)
)
SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
       candidate_type, candidate_price,
       units AS expected_daily_units, revenue AS expected_daily_revenue, spend AS expected_daily_ads_spend,
       profit AS expected_daily_profit, modeling_price_points, modeled_candidate_count,
       COLUMNS('_slope|_intercept'), min_modeling_price, max_modeling_price, price_step, source_observed_price
FROM options JOIN response_curves USING (user_id, marketplace, sku)
