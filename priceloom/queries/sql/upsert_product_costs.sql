-- uses: unit_costs
WITH edited AS (
    SELECT user_id, marketplace, sku, count(DISTINCT edit_id) AS edits,
           arg_max(COLUMNS('cogs|fba_fee|amazon_fee_percent'), (edited_at, edit_id))
    FROM cost_edits WHERE COLUMNS(['user_id', 'marketplace', 'sku']) IS NOT NULL GROUP BY ALL
)
SELECT user_id, marketplace, sku, ifnull(edited.cogs, unit_costs.cogs) AS cogs,
       ifnull(edited.fba_fee, unit_costs.fba_fee) AS fba_fee,
       ifnull(edited.amazon_fee_percent, unit_costs.amazon_fee_percent) AS amazon_fee_percent,
       ifnull(edits, 0) AS edits, if(edits IS NULL, 'kept', if(cost_rows IS NULL, 'inserted', 'updated')) AS outcome
FROM unit_costs FULL JOIN edited USING (user_id, marketplace, sku)
