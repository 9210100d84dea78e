-- uses: window_orders
SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
       max(marketplace_id) AS marketplace_id, sku, max(COLUMNS(['asin', 'currency_code'])),
       count(*) AS order_lines, count(DISTINCT order_date) AS days_with_data, sum(quantity)::BIGINT AS units_sold,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit_before_ads)::DECIMAL(28, 6) AS profit,
       units_sold / 2 AS units_per_30_days, sum(revenue) / nullif(units_sold, 0) AS avg_unit_price,
       count(DISTINCT paid) AS raw_unique_prices, min(paid) AS min_price, max(paid) AS max_price,
       any_value(has_complete_costs) AS has_complete_costs
FROM (SELECT *, if(price > 0, price, NULL) AS paid FROM window_orders)
GROUP BY user_id, marketplace, sku
