-- uses: current_profit_after_ads, current_price
WITH costed AS (
    SELECT *, 1 - 0.01 * amazon_fee_percent AS kept
    FROM current_profit_after_ads LEFT JOIN current_price USING (user_id, marketplace, sku)
    WHERE has_complete_cost_data
)
SELECT user_id, marketplace, sku, current_price,
       (current_price * kept - cogs - fba_fee)::DECIMAL(28, 6) AS unit_margin,
       if(kept > 0, (cogs + fba_fee) / kept, NULL) AS break_even_price,
       if(actual_units_60d > 0, break_even_price + ads_spend_60d / actual_units_60d / kept, NULL)
           AS break_even_price_with_ads,
       CASE WHEN current_price IS NULL THEN NULL WHEN unit_margin < 0 THEN 'below_cost'
            WHEN unit_margin * actual_units_60d < ads_spend_60d THEN 'lost_to_ads' ELSE 'covered' END AS standing
FROM costed
