-- uses: unit_costs
WITH spellings AS (
    SELECT 'connections' AS rule, user_id, marketplace, seller_connection_id AS value FROM order_lines
    UNION SELECT 'connections', user_id, marketplace, seller_connection_id FROM ad_reports
    UNION SELECT 'marketplace_ids', user_id, marketplace, marketplace_id FROM order_lines
    UNION SELECT 'currencies', user_id, marketplace, currency_code FROM order_lines WHERE currency_code IS NOT NULL
)
FROM (
    SELECT 'cost_rows' AS rule, user_id, marketplace, sku, cost_rows AS found FROM unit_costs
    UNION ALL SELECT rule, user_id, marketplace, NULL, count(*) FROM spellings GROUP BY ALL
)
WHERE found > 1 AND user_id IS NOT NULL AND marketplace IS NOT NULL
