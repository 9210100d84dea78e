-- uses: window_orders
SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
       max(marketplace_id) AS marketplace_id, sku, max(asin) AS asin, order_date, price,
       max(currency_code) AS currency_code, count(*) AS orders, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit_before_ads)::DECIMAL(28, 6) AS profit_before_ads,
       any_value(has_complete_costs) AS has_complete_costs
FROM window_orders WHERE price > 0 GROUP BY ALL
