-- uses: dashboard_products
WITH sorted AS (
    SELECT user_id, marketplace, price, quantity,
           CASE WHEN sku IS NULL OR price IS NULL OR quantity IS NULL THEN 'incomplete'
                WHEN id NOT IN (SELECT id FROM valid_orders) THEN 'cancelled'
                WHEN user_id IS NULL OR marketplace IS NULL OR order_date IS NULL THEN 'unplaced'
                WHEN id NOT IN (SELECT id FROM window_orders) THEN 'outside_window'
                WHEN qualified THEN 'on_dashboard' ELSE 'unqualified' END AS bucket
    FROM source_orders LEFT JOIN dashboard_products USING (user_id, marketplace, sku)
)
SELECT user_id, marketplace, bucket, count(*) AS line_count, ifnull(sum(quantity), 0)::BIGINT AS units,
       ifnull(sum(price::DECIMAL(24, 2) * quantity), 0)::DECIMAL(24, 2) AS revenue
FROM sorted GROUP BY ALL
