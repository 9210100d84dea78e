WITH recent AS (
    FROM ad_reports WHERE user_id IS NOT NULL AND marketplace IS NOT NULL
    QUALIFY max(report_date) OVER (PARTITION BY user_id, marketplace) - report_date < 60
)
SELECT user_id, marketplace, sku, max(asin) AS asin, count(DISTINCT report_date) AS ads_days,
       sum(impressions)::BIGINT AS impressions_60d, sum(clicks)::BIGINT AS clicks_60d,
       sum(ads_spend)::DECIMAL(24, 2) AS ads_spend_60d, sum(ads_units)::BIGINT AS ads_units_60d,
       sum(ads_sales_revenue)::DECIMAL(24, 2) AS ads_sales_60d
FROM recent WHERE sku IS NOT NULL GROUP BY ALL
