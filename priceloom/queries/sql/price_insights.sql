-- uses: allocate_ads
WITH totals AS (
    SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
           max(marketplace_id) AS marketplace_id, sku, max(COLUMNS(['asin', 'currency_code'])),
           price, count(*) AS days_seen, sum(COLUMNS(['orders', 'units']))::BIGINT,
           sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit_before_ads)::DECIMAL(28, 6) AS profit_before_ads,
           round(fsum(ads_spend_allocated), 11) AS ads_spend, sum(profit) AS profit,
           round(fsum(COLUMNS('(impressions|clicks|ads_units|ads_sales_revenue)_allocated')), 11) AS '\1',
           stddev_samp(units) AS deviation
    FROM allocate_ads GROUP BY ALL
)
SELECT * EXCLUDE (deviation), units / days_seen AS avg_daily_units, revenue / days_seen AS avg_daily_revenue,
       profit / days_seen AS avg_daily_profit, ads_spend / days_seen AS avg_daily_ads_spend,
       deviation AS stddev_daily_units,
       least(greatest(1 - deviation / nullif(avg_daily_units, 0), 0), 1) AS confidence_per_price,
       avg_daily_revenue AS revenue_per_day, avg_daily_profit AS profit_per_day,
       avg_daily_ads_spend AS ads_spend_per_day, ads_sales_revenue / days_seen AS ads_sales_per_day,
       clicks / nullif(impressions, 0) AS ctr, ads_spend / nullif(clicks, 0) AS cpc,
       ads_sales_revenue / nullif(ads_spend, 0) AS roas, ads_spend / nullif(ads_sales_revenue, 0) AS acos,
       ads_spend / nullif(revenue, 0) AS tacos, orders / nullif(clicks, 0) AS orders_per_click,
       CASE WHEN days_seen < 2 THEN 'Very Low' WHEN days_seen < 3 OR units < 10 THEN 'Low'
            WHEN days_seen < 7 OR units < 20 OR round(confidence_per_price, 12) < 0.5 THEN 'Medium'
            ELSE 'High' END AS confidence_label,
       confidence_label IN ('Medium', 'High') AND round(confidence_per_price, 12) >= 0.3 AS is_effective_price_point,
       confidence_label = 'High' AS is_modeling_price_point
FROM totals
