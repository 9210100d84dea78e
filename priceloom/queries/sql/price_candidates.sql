-- uses: candidate_price_grid
WITH points AS (FROM sku_price_points WHERE is_modeling_price_point),
texts AS (
    SELECT user_id, marketplace, sku, max(COLUMNS('seller_connection_id|marketplace_id|asin|currency_code'))
    FROM points GROUP BY ALL
), options AS (
    SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
           'observed' AS candidate_type, price::DECIMAL(12, 2) AS candidate_price,
           avg_daily_units_at_price AS units, avg_daily_revenue_at_price AS revenue,
           avg_daily_profit_at_price AS profit, price AS source_observed_price
    FROM points
    UNION ALL BY NAME
    SELECT texts.*, 'modeled' AS candidate_type, candidate_price,
           greatest(0, demand_intercept + demand_slope * candidate_price) AS units, candidate_price * units AS revenue
    FROM texts
    JOIN candidate_price_grid USING (user_id, marketplace, sku)
    JOIN demand_curves USING (user_id, marketplace, sku)
)
SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
       candidate_type, candidate_price,
       units AS expected_daily_units, revenue AS expected_daily_revenue, profit AS expected_daily_profit,
       60 * units AS expected_units_60d, 60 * revenue AS expected_revenue_60d, 60 * profit AS expected_profit_60d,
       modeling_price_points, modeled_candidate_count, demand_slope, demand_intercept,
       min_modeling_price, max_modeling_price, price_step, source_observed_price
FROM options JOIN demand_curves USING (user_id, marketplace, sku)
