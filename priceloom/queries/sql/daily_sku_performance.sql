-- uses: orders_with_ads
SELECT user_id, order_date, marketplace, sku, sum(quantity)::BIGINT AS units_sold,
       avg(price)::DECIMAL(30, 8)::DECIMAL(10, 2) AS avg_price,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(row_profit)::DECIMAL(24, 2) AS total_profit,
       (sum(row_profit) / nullif(sum(revenue), 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS profit_margin,
       ifnull(sum(ads_spend), 0)::DECIMAL(24, 2) AS ads_spend, ifnull(sum(clicks), 0)::BIGINT AS clicks,
       ifnull(sum(impressions), 0)::BIGINT AS impressions,
       (ifnull(sum(clicks), 0) / nullif(sum(impressions), 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS ctr
FROM orders_with_ads GROUP BY ALL
