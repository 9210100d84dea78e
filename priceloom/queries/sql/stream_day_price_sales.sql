-- uses: order_economics
SELECT user_id, marketplace, sku, order_date, price, count(*) AS orders, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit_before_ads)::DECIMAL(28, 6) AS profit_before_ads
FROM order_economics WHERE COLUMNS(['user_id', 'marketplace', 'order_date']) IS NOT NULL GROUP BY ALL
