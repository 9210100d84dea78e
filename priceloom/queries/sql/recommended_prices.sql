-- uses: price_guardrails, profit_opportunities
-- The price recommendations without their free-text reason.
WITH allowed AS (
    SELECT plan_item_id, candidate_type, candidate_price AS recommended_price, expected_revenue_60d,
           profit AS expected_profit_60d, expected_revenue_60d - current_revenue_60d AS expected_revenue_uplift,
           profit - current_profit_60d AS expected_profit_uplift,
           CASE goal WHEN 'revenue' THEN expected_revenue_uplift WHEN 'profit' THEN expected_profit_uplift END AS gain
    FROM price_guardrails
    JOIN candidate_profits USING (user_id, marketplace, sku)
    JOIN profit_opportunities USING (user_id, marketplace, sku)
    WHERE candidate_price BETWEEN min_allowed_price AND max_allowed_price
    QUALIFY max(gain) OVER (PARTITION BY plan_item_id) - gain <= 1e-6
), best AS (SELECT DISTINCT ON (plan_item_id) * FROM allowed ORDER BY candidate_type, recommended_price)
SELECT plan_item_id, user_id, marketplace, sku, goal, if(gain IS NULL, 'hold', 'model_based') AS algorithm_mode,
       'new' AS status, current_price, recommended_price, min_allowed_price, max_allowed_price,
       pricing_evidence_score, pricing_evidence_label, modeling_price_points::INT AS modeling_price_points,
       effective_price_points::INT AS effective_price_points, COLUMNS('^expected_')
FROM price_guardrails
LEFT JOIN sku_pricing_scores USING (user_id, marketplace, sku)
LEFT JOIN (FROM best WHERE gain > 1e-6) USING (plan_item_id)
