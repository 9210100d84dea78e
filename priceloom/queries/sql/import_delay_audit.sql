-- uses: valid_orders
WITH delays AS (
    SELECT *, greatest(timezone('UTC', imported_at)::DATE - order_date, 0)::INT AS delay,
           cume_dist() OVER (PARTITION BY user_id, marketplace ORDER BY delay) AS arrived
    FROM valid_orders WHERE COLUMNS(['user_id', 'marketplace', 'order_date', 'imported_at']) IS NOT NULL
)
SELECT user_id, marketplace, count(*) AS line_count, count(*) FILTER (delay > 2) AS late_lines,
       sum(if(delay > 2, price::DECIMAL(24, 2) * quantity, 0))::DECIMAL(24, 2) AS late_revenue,
       min(delay) FILTER (arrived >= 0.99) AS p99_delay_days, max(delay) AS max_delay_days
FROM delays GROUP BY ALL
