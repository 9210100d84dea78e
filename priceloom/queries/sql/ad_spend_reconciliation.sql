-- uses: day_price_sales
WITH periods AS (SELECT DISTINCT user_id, marketplace, period_start, period_end FROM window_orders),
days AS (
    SELECT user_id, marketplace, sku, order_date AS report_date, sum(revenue) AS takings
    FROM day_price_sales GROUP BY ALL
), reports AS (SELECT *, count(*) AS copies FROM ad_reports GROUP BY ALL)
SELECT user_id, marketplace,
       CASE WHEN user_id IS NULL OR marketplace IS NULL OR sku IS NULL OR report_date IS NULL THEN 'unplaced'
            WHEN period_end IS NULL THEN 'no_orders'
            WHEN report_date < period_start OR report_date > period_end THEN 'outside_window'
            WHEN ifnull(takings, 0) <= 0 THEN 'no_sales' ELSE 'allocated' END AS bucket,
       sum(copies)::BIGINT AS report_rows, ifnull(sum(copies * ads_spend), 0)::DECIMAL(24, 2) AS ads_spend,
       ifnull(sum(copies * ads_spend) - sum(ads_spend), 0)::DECIMAL(24, 2) AS repeated_spend
FROM reports
LEFT JOIN periods USING (user_id, marketplace)
LEFT JOIN days USING (user_id, marketplace, sku, report_date)
GROUP BY ALL
