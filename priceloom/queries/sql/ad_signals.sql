-- uses: revenue_opportunities, trailing_ads
WITH totals AS (
    SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, product.asin, currency_code,
           current_revenue_60d, revenue_opportunity_60d, ifnull(COLUMNS('^(ads|impressions|clicks)_'), 0)
    FROM revenue_opportunities product LEFT JOIN trailing_ads USING (user_id, marketplace, sku)
), typed AS (
    SELECT *, if(impressions_60d > 0, clicks_60d / impressions_60d, NULL) AS ctr,
           if(clicks_60d > 0, ads_spend_60d / clicks_60d, NULL) AS cpc,
           if(ads_spend_60d > 0, round(ads_sales_60d / ads_spend_60d, 14), NULL) AS roas,
           if(current_revenue_60d > 0, round(ads_spend_60d / current_revenue_60d, 15), NULL) AS tacos,
           CASE WHEN ads_spend_60d = 0 THEN 'no_ads'
                WHEN NOT (ads_spend_60d < 50 AND clicks_60d < 20 AND ads_units_60d < 3)
                     AND roas >= 5 AND tacos <= 0.05 THEN 'underinvested'
                WHEN ads_spend_60d >= 100 AND roas < 2 THEN 'inefficient'
                ELSE if(roas >= 3 AND tacos <= 0.1, 'healthy', 'monitor') END AS signal_type
    FROM totals
)
FROM typed JOIN (VALUES
    ('no_ads', 'No ads running', 1),
    ('underinvested', 'High ROAS, consider scaling', 1),
    ('inefficient', 'Advertising efficiency concern', 1),
    ('healthy', 'Advertising healthy', 2),
    ('monitor', 'Monitor advertising performance', 3)
) labels (signal_type, signal_label, signal_priority) USING (signal_type)
