-- uses: order_economics
WITH ends AS (
    SELECT user_id, marketplace, least(max(order_date), (SELECT today FROM calendar)) AS period_end
    FROM valid_orders GROUP BY user_id, marketplace
)
SELECT id, user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code, order_date, price,
       quantity, revenue, profit_before_ads, has_complete_costs, period_end - 59 AS period_start, period_end
FROM order_economics JOIN ends USING (user_id, marketplace)
WHERE period_end - order_date BETWEEN 0 AND 59
