-- uses: serve_stored_tables
FROM serve_stored_tables
SEMI JOIN (FROM optimization_plan_items WHERE status = 'active') USING (user_id, marketplace, sku)
