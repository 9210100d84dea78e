-- uses: orders_with_ads
SELECT user_id, marketplace, sku, price, count(DISTINCT order_date) AS active_days,
       sum(quantity)::BIGINT AS total_units,
       (total_units / nullif(active_days, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_daily_units,
       sum(revenue)::DECIMAL(24, 2) AS total_revenue, sum(row_profit)::DECIMAL(24, 2) AS total_profit,
       (sum(row_profit) / nullif(total_revenue, 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS profit_margin,
       price AS avg_price, ifnull(sum(ads_spend), 0)::DECIMAL(24, 2) AS ads_spend,
       ifnull(sum(clicks), 0)::BIGINT AS clicks, ifnull(sum(impressions), 0)::BIGINT AS impressions,
       (ifnull(sum(clicks), 0) / nullif(sum(impressions), 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS ctr,
       (ifnull(sum(ads_spend), 0) / nullif(total_revenue, 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS tacos,
       (1 - stddev_samp(quantity) / nullif(avg(quantity), 0))::DECIMAL(30, 10)::DECIMAL(24, 4) AS price_performance
FROM orders_with_ads
WHERE price > 0
GROUP BY user_id, marketplace, sku, price
