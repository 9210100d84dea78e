-- uses: profit_opportunities, upsert_product_costs
WITH edited AS (WITH product_costs AS (FROM upsert_product_costs) FROM (${profit_opportunities}))
SELECT user_id, marketplace, sku, was.current_profit_60d AS profit_before, edited.current_profit_60d AS profit_after,
       was.best_profit_price AS best_price_before, edited.best_profit_price AS best_price_after,
       was.profit_opportunity_60d AS opportunity_before, edited.profit_opportunity_60d AS opportunity_after,
       best_price_before IS DISTINCT FROM best_price_after AS price_moves
FROM profit_opportunities was JOIN edited USING (user_id, marketplace, sku)
WHERE was.cogs IS DISTINCT FROM edited.cogs OR was.fba_fee IS DISTINCT FROM edited.fba_fee
   OR was.amazon_fee_percent IS DISTINCT FROM edited.amazon_fee_percent
