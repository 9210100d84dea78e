-- uses: revenue_opportunities, gross_actuals
SELECT user_id, marketplace, sku, if(gross_units <> 0, gross_units, units_sold) AS actual_units_60d,
       if(gross_revenue <> 0, gross_revenue, current_revenue_60d) AS actual_revenue_60d,
       ifnull(gross_spend, 0) AS ads_spend_60d, cogs, fba_fee, amazon_fee_percent,
       has_complete_costs IS TRUE AS has_complete_cost_data,
       (actual_revenue_60d * (100.0 - amazon_fee_percent) * 0.01 - actual_units_60d * (cogs + fba_fee)
        - ads_spend_60d)::DECIMAL(28, 6) AS current_profit_60d
FROM revenue_opportunities
LEFT JOIN gross_actuals USING (user_id, marketplace, sku)
LEFT JOIN unit_costs USING (user_id, marketplace, sku)
