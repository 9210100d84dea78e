-- uses: daily_dynamics
FROM daily_dynamics SEMI JOIN (FROM optimization_plan_items WHERE status = 'active') USING (user_id, marketplace, sku)
WHERE date_trunc('month', order_date) = date_trunc('month', (SELECT today FROM calendar))
