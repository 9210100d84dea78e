-- uses: day_price_sales, daily_ads
WITH shares AS (
    SELECT *, sum(revenue) OVER (PARTITION BY user_id, marketplace, sku, order_date) AS whole,
           if(whole > 0, revenue / whole, 0) AS share
    FROM day_price_sales
), reported AS (
    SELECT user_id, marketplace, sku, order_date, sum(COLUMNS('impressions|clicks|^ads_')) FROM daily_ads GROUP BY ALL
)
SELECT shares.* EXCLUDE (whole, share), ifnull(ads_spend, 0)::DECIMAL(24, 2) AS daily_ads_spend,
       ifnull(impressions, 0)::BIGINT AS daily_impressions, ifnull(clicks, 0)::BIGINT AS daily_clicks,
       ifnull(ads_units, 0)::BIGINT AS daily_ads_units,
       ifnull(ads_sales_revenue, 0)::DECIMAL(24, 2) AS daily_ads_sales_revenue,
       share * daily_ads_spend AS ads_spend_allocated, share * daily_impressions AS impressions_allocated,
       share * daily_clicks AS clicks_allocated, share * daily_ads_units AS ads_units_allocated,
       share * daily_ads_sales_revenue AS ads_sales_revenue_allocated,
       profit_before_ads - ads_spend_allocated AS profit
FROM shares LEFT JOIN reported USING (user_id, marketplace, sku, order_date)
