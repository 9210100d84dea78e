-- uses: current_price
SELECT id AS plan_item_id, plan_id, user_id, marketplace, sku, goal, current_price,
       (current_price::DECIMAL(20, 2) * (1 - 0.01 * min_price_delta_percent))::DECIMAL(18, 2) AS min_allowed_price,
       (current_price::DECIMAL(20, 2) * (1 + 0.01 * max_price_delta_percent))::DECIMAL(18, 2) AS max_allowed_price
FROM optimization_plan_items LEFT JOIN current_price USING (user_id, marketplace, sku)
WHERE status = 'active' AND plan_id IN (SELECT id FROM optimization_plans WHERE status = 'active')
