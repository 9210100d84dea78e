-- uses: current_profit_after_ads
SELECT price_candidates.*,
       expected_revenue_60d * (1 - amazon_fee_percent / 100) - expected_units_60d * (cogs + fba_fee)
       - ads_spend_60d AS profit
FROM price_candidates JOIN current_profit_after_ads USING (user_id, marketplace, sku)
