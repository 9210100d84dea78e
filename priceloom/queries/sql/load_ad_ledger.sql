-- uses: valid_orders
WITH sales_ends AS (
    SELECT user_id, marketplace, least(max(order_date), any_value(today)) AS last_sale
    FROM valid_orders, calendar WHERE order_date IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, max(report_date) OVER (PARTITION BY user_id, marketplace) AS latest
    FROM ad_reports LEFT JOIN sales_ends USING (user_id, marketplace)
)
SELECT user_id, marketplace, count(DISTINCT report_date) AS report_days, count(*) AS reports,
       coalesce(sum(ads_spend), 0)::DECIMAL(24, 2) AS ads_spend, max(report_date) AS last_report,
       count(report_date) FILTER (
           user_id IS NOT NULL AND marketplace IS NOT NULL
           AND (last_sale IS NULL OR least(latest, last_sale) - report_date < 60)
       ) AS open_reports
FROM placed GROUP BY ALL
