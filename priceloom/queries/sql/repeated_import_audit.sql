-- uses: valid_orders
WITH batches AS (
    SELECT user_id, marketplace, order_date, imported_at, count(*) AS line_count,
           list_sort(list(to_json((sku, price, quantity, order_status))::VARCHAR)) AS content,
           sum(if(id IN (SELECT id FROM valid_orders), price::DECIMAL(24, 2) * quantity, 0)) AS takings
    FROM order_lines WHERE COLUMNS(['user_id', 'marketplace', 'order_date', 'imported_at']) IS NOT NULL
    GROUP BY user_id, marketplace, order_date, imported_at
)
SELECT user_id, marketplace, order_date, imported_at,
       min(imported_at) OVER (PARTITION BY user_id, marketplace, order_date, content) AS first_imported_at,
       line_count, takings::DECIMAL(24, 2) AS overstated_revenue
FROM batches WHERE line_count >= 5 QUALIFY imported_at > first_imported_at
