-- uses: day_price_sales
SELECT DISTINCT ON (user_id, marketplace, sku) user_id, marketplace, sku,
       order_date AS last_sale_date, price AS current_price
FROM day_price_sales ORDER BY order_date DESC, price DESC
