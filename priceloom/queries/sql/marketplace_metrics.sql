-- uses: window_orders
SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
       max(COLUMNS(['marketplace_id', 'currency_code'])),
       min(order_date) AS period_start_actual, max(order_date) AS period_end_actual,
       count(DISTINCT order_date) AS days_with_data, sum(quantity)::BIGINT AS units_sold,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit_before_ads)::DECIMAL(28, 6) AS profit,
       days_with_data >= 30 AND units_sold >= 40 AS qualified_marketplace
FROM window_orders GROUP BY user_id, marketplace
