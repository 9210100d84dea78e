-- uses: profit_opportunities
WITH net AS (
    SELECT user_id, marketplace, sku,
           (ifnull(gross_revenue, current_revenue_60d) * (100.0 - amazon_fee_percent) * 0.01
            - ifnull(gross_units, units_sold) * (cogs + fba_fee) - ifnull(gross_spend, 0))::DECIMAL(28, 6) AS earned
    FROM revenue_opportunities
    LEFT JOIN gross_actuals USING (user_id, marketplace, sku)
    LEFT JOIN unit_costs USING (user_id, marketplace, sku)
)
SELECT profit_opportunities.* REPLACE (
    earned AS current_profit_60d,
    CASE WHEN earned IS NULL THEN NULL
         WHEN best_modeled_profit_60d IS NOT NULL THEN greatest(best_modeled_profit_60d - earned, 0)
         WHEN least(current_revenue_60d, revenue_opportunity_60d) > 0
             THEN revenue_opportunity_60d * greatest(earned / current_revenue_60d, 0) END AS profit_opportunity_60d)
FROM profit_opportunities JOIN net USING (user_id, marketplace, sku)
