WITH sold AS (
    SELECT user_id, marketplace, sku, coalesce(seller_connection_id, '') AS link, order_date AS report_date,
           max(seller_connection_id) AS connection, max(COLUMNS(['marketplace_id', 'asin', 'currency_code'])),
           sum(quantity) AS units, sum(price::DECIMAL(24, 2) * quantity) AS takings
    FROM order_lines
    WHERE COLUMNS(['sku', 'order_date', 'price', 'quantity']) IS NOT NULL
    GROUP BY ALL
), shown AS (
    SELECT user_id, marketplace, sku, coalesce(seller_connection_id, '') AS link, report_date,
           max(seller_connection_id) AS connection, max(asin) AS asin, sum(COLUMNS('impressions|clicks|^ads_'))
    FROM ad_reports
    WHERE length(user_id) > 0 AND COLUMNS(['sku', 'report_date']) IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, greatest(sold.connection, shown.connection) AS seller_connection_id, marketplace, marketplace_id,
       sku, coalesce(sold.asin, shown.asin) AS asin, report_date, currency_code,
       ifnull(units, 0)::BIGINT AS units_sold, ifnull(takings, 0)::DECIMAL(24, 2) AS revenue,
       ifnull(impressions, 0)::BIGINT AS ads_impressions, ifnull(clicks, 0)::BIGINT AS ads_clicks,
       ifnull(ads_spend, 0)::DECIMAL(24, 2) AS ads_spend, ifnull(ads_units, 0)::BIGINT AS ads_units,
       ifnull(ads_sales_revenue, 0)::DECIMAL(24, 2) AS ads_sales_revenue
FROM sold FULL JOIN shown USING (user_id, marketplace, sku, link, report_date)
