SELECT user_id, seller_connection_id, marketplace, sku, asin, report_date, impressions, clicks, ads_units,
       ads_spend, ads_sales_revenue
FROM ad_reports
