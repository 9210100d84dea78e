-- uses: sku_sales_metrics, marketplace_metrics
WITH folded AS (
    SELECT sku, translate(trim(sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (SELECT sku FROM unit_costs UNION SELECT sku FROM sku_sales_metrics)
), hints AS (
    SELECT user_id, marketplace, plain, min(sku) AS similar_sku
    FROM unit_costs JOIN folded USING (sku) WHERE has_complete_costs GROUP BY ALL
)
SELECT user_id, marketplace, sku, product.revenue,
       concat_ws(',', if(cogs IS NULL, 'cogs', NULL), if(fba_fee IS NULL, 'fba_fee', NULL),
                 if(amazon_fee_percent IS NULL, 'amazon_fee_percent', NULL)) AS missing,
       if(storefront.revenue > 0, product.revenue / storefront.revenue, NULL) AS revenue_share,
       row_number() OVER (PARTITION BY user_id, marketplace ORDER BY product.revenue DESC, sku) AS priority, similar_sku
FROM sku_sales_metrics product
JOIN marketplace_metrics storefront USING (user_id, marketplace)
JOIN folded USING (sku)
LEFT JOIN unit_costs USING (user_id, marketplace, sku)
LEFT JOIN hints USING (user_id, marketplace, plain)
WHERE NOT product.has_complete_costs
