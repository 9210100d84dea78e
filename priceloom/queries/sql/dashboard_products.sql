-- uses: sku_pricing_scores, marketplace_metrics
SELECT * FROM sku_pricing_scores
SEMI JOIN (FROM marketplace_metrics WHERE qualified_marketplace) USING (user_id, marketplace)
WHERE qualified
