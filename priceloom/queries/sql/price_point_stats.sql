-- uses: day_price_sales
SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
       max(marketplace_id) AS marketplace_id, sku, max(COLUMNS(['asin', 'currency_code'])),
       price, count(*) AS days_seen, sum(units)::BIGINT AS units_at_price,
       sum(revenue)::DECIMAL(24, 2) AS revenue_at_price,
       sum(profit_before_ads)::DECIMAL(28, 6) AS profit_at_price,
       units_at_price / days_seen AS avg_daily_units_at_price,
       revenue_at_price / days_seen AS avg_daily_revenue_at_price,
       profit_at_price / days_seen AS avg_daily_profit_at_price,
       stddev_samp(units) AS stddev_daily_units_at_price,
       sum(units) / nullif(sum(sum(units)) OVER product, 0) AS units_share,
       sum(revenue) / nullif(sum(sum(revenue)) OVER product, 0) AS revenue_share,
       revenue_at_price / nullif(units_at_price, 0) AS avg_unit_price_at_price
FROM day_price_sales
GROUP BY user_id, marketplace, sku, price
WINDOW product AS (PARTITION BY user_id, marketplace, sku)
