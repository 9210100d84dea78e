-- uses: ad_opportunities
WITH actions AS (
    SELECT user_id, marketplace, sku, 'price' AS lever, pricing_revenue_opportunity_60d AS amount FROM ad_opportunities
    UNION ALL SELECT user_id, marketplace, sku, 'ads', ads_revenue_opportunity_60d FROM ad_opportunities
)
SELECT user_id, marketplace, row_number() OVER (storefront ORDER BY round(amount, 6) DESC, sku, lever)::INT AS place,
       sku, lever, amount, amount / sum(amount) OVER storefront AS share
FROM actions WHERE amount > 1e-6
WINDOW storefront AS (PARTITION BY user_id, marketplace)
QUALIFY place <= 10
