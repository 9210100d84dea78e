SELECT user_id, seller_connection_id, marketplace, sku, max(asin) AS asin, report_date AS order_date,
       coalesce(sum(ads_spend), 0)::DECIMAL(24, 2) AS ads_spend,
       coalesce(sum(COLUMNS('^(impressions|clicks|ads_units)')), 0)::BIGINT,
       coalesce(sum(ads_sales_revenue), 0)::DECIMAL(24, 2) AS ads_sales_revenue
FROM ad_reports
WHERE COLUMNS(['user_id', 'marketplace', 'sku', 'report_date']) IS NOT NULL
GROUP BY ALL
