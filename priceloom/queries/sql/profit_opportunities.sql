-- uses: best_profit_price
WITH present AS (
    SELECT *, actual_revenue_60d / nullif(actual_units_60d, 0) AS paid,
           (paid * (1 - amazon_fee_percent / 100) - cogs - fba_fee) / paid AS margin
    FROM current_profit_after_ads
)
SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
       current_revenue_60d, present.current_profit_60d, revenue_opportunity_method, revenue_opportunity_60d,
       COLUMNS('^best_'), cogs, fba_fee, amazon_fee_percent, ads_spend_60d, has_complete_cost_data,
       CASE WHEN NOT has_complete_cost_data THEN NULL
            WHEN best.sku IS NOT NULL THEN greatest(best_modeled_profit_60d - present.current_profit_60d, 0)
            WHEN least(current_revenue_60d, revenue_opportunity_60d, actual_units_60d) > 0
                THEN revenue_opportunity_60d * greatest(margin, 0) END AS profit_opportunity_60d
FROM revenue_opportunities
JOIN present USING (user_id, marketplace, sku)
LEFT JOIN best_profit_price best USING (user_id, marketplace, sku)
