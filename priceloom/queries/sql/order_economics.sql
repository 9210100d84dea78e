-- uses: valid_orders, unit_costs
SELECT id, user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, order_date, price, quantity,
       currency_code, (price::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS revenue,
       cogs, fba_fee, amazon_fee_percent,
       (revenue * amazon_fee_percent * 0.01)::DECIMAL(28, 6) AS amazon_fee,
       (revenue - quantity * (cogs + fba_fee)::DECIMAL(24, 2) - amazon_fee)::DECIMAL(28, 6) AS profit_before_ads,
       coalesce(has_complete_costs, false) AS has_complete_costs
FROM valid_orders LEFT JOIN unit_costs USING (user_id, marketplace, sku)
