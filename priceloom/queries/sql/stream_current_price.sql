-- uses: past_sales
SELECT user_id, marketplace, sku, order_date AS last_sale_date, max(price) AS current_price,
       lead(order_date) OVER newest AS previous_sale_date, lead(max(price)) OVER newest AS previous_price,
       (current_price <> previous_price) IS TRUE AS price_changed
FROM past_sales WHERE price > 0 GROUP BY user_id, marketplace, sku, order_date
WINDOW newest AS (PARTITION BY user_id, marketplace, sku ORDER BY order_date DESC)
QUALIFY row_number() OVER newest = 1
