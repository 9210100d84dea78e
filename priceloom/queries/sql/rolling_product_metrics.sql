-- uses: past_sales
WITH days AS (
    SELECT user_id, marketplace, sku, order_date, sum(quantity) AS units, sum(revenue) AS revenue
    FROM past_sales GROUP BY ALL
), totals AS (
    SELECT user_id, marketplace, sku, here.order_date, count(*) AS days_60d, sum(seen.units)::BIGINT AS units_60d,
           sum(seen.revenue)::DECIMAL(24, 2) AS revenue_60d, count(*) >= 30 AND sum(seen.units) >= 40 AS qualified
    FROM days here JOIN days seen USING (user_id, marketplace, sku)
    WHERE here.order_date - seen.order_date BETWEEN 0 AND 59 GROUP BY ALL
)
SELECT *, CASE qualified::INT - lag(qualified::INT) OVER (PARTITION BY user_id, marketplace, sku ORDER BY order_date)
              WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' END AS transition
FROM totals
