-- uses: daily_sales_ads_fact
WITH recent AS (
    SELECT * FROM daily_sales_ads_fact
    WHERE user_id IS NOT NULL AND marketplace IS NOT NULL
    QUALIFY max(report_date) OVER (PARTITION BY user_id, marketplace) - report_date < 60
), totals AS (
    SELECT user_id, seller_connection_id, marketplace, sku, max(COLUMNS(['asin', 'currency_code'])),
           sum(revenue)::DECIMAL(24, 2) AS revenue, sum(units_sold)::BIGINT AS units_sold,
           sum(ads_spend)::DECIMAL(24, 2) AS ads_spend, sum(ads_units)::BIGINT AS ads_units,
           sum(ads_sales_revenue)::DECIMAL(24, 2) AS ads_sales_revenue
    FROM recent GROUP BY ALL
)
SELECT *, (revenue - ads_spend)::DECIMAL(24, 2) AS contribution_after_ads,
       if(revenue > 0, ads_spend / revenue, NULL)::DECIMAL(30, 10)::DECIMAL(24, 4) AS tacos,
       if(ads_sales_revenue > 0, ads_spend / ads_sales_revenue, NULL)::DECIMAL(30, 10)::DECIMAL(24, 4) AS acos
FROM totals
