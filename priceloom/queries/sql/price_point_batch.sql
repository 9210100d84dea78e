-- uses: sku_price_points
SELECT user_id, marketplace, sku, asin, currency_code, price, units_at_price AS units_60d, orders_60d,
       revenue_at_price AS revenue_60d, profit_at_price AS profit_60d, days_seen::INT AS active_days, units_share,
       COLUMNS('avg_daily_(.*)_at_price') AS 'avg_\1_per_day', confidence_per_price AS demand_confidence,
       is_effective_price_point AS is_effective, is_modeling_price_point IS TRUE AS is_modeling_point,
       timezone('UTC', (SELECT today FROM calendar)::TIMESTAMP) AS calculated_at
FROM sku_price_points
JOIN (SELECT user_id, marketplace, sku, price, count(*) AS orders_60d FROM window_orders GROUP BY ALL)
    USING (user_id, marketplace, sku, price)
