-- uses: valid_orders
WITH ruled AS (
    SELECT line.id, user_id, marketplace, sku, order_date, price, advice.id AS recommendation_id,
           CASE WHEN price < min_allowed_price THEN 'below' WHEN price > max_allowed_price THEN 'above' END AS side,
           if(side = 'below', min_allowed_price, max_allowed_price) AS allowed_price, quantity
    FROM valid_orders line JOIN optimization_recommendations advice USING (user_id, marketplace, sku)
    WHERE price > 0 AND status = 'accepted' AND timezone('UTC', created_at)::DATE < order_date
    QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY created_at DESC, advice.id DESC) = 1
)
SELECT * EXCLUDE (quantity), ((price - allowed_price)::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS revenue_gap
FROM ruled WHERE side IS NOT NULL
