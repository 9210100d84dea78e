-- uses: sku_ad_contribution
SELECT user_id, marketplace, sku, sum(units_sold)::BIGINT AS gross_units,
       sum(revenue)::DECIMAL(24, 2) AS gross_revenue, sum(ads_spend)::DECIMAL(24, 2) AS gross_spend
FROM sku_ad_contribution GROUP BY ALL
