-- uses: valid_orders, daily_sales_ads_fact
WITH dates AS (
    SELECT user_id, marketplace, least(order_date, (SELECT today FROM calendar)) AS order_end
    FROM valid_orders WHERE order_date IS NOT NULL
    UNION ALL BY NAME SELECT user_id, marketplace, report_date AS fact_end FROM daily_sales_ads_fact
    UNION ALL BY NAME SELECT user_id, marketplace, report_date AS ads_end FROM ad_reports WHERE report_date IS NOT NULL
)
SELECT *, (greatest(order_end, fact_end, ads_end) - least(order_end, fact_end, ads_end))::INT AS spread_days,
       greatest(0, 60 - spread_days) AS shared_days, ((SELECT today FROM calendar) - order_end)::INT AS stale_days
FROM (SELECT user_id, marketplace, max(COLUMNS('_end')) FROM dates GROUP BY ALL)
WHERE user_id IS NOT NULL AND marketplace IS NOT NULL
