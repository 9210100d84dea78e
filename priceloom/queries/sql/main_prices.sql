-- uses: past_sales
SELECT user_id, marketplace, sku, order_date, arg_max(price, (units, price)) AS price, sum(units) AS units
FROM (SELECT user_id, marketplace, sku, order_date, price, sum(quantity) AS units FROM past_sales GROUP BY ALL)
WHERE price > 0 GROUP BY ALL
