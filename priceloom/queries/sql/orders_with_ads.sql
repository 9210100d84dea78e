-- uses: unit_costs
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, marketplace, sku, order_date ORDER BY price DESC NULLS FIRST, id) AS turn
    FROM order_lines
), charges AS (
    SELECT user_id, marketplace, sku, report_date AS order_date, 1 AS turn, sum(ads_spend)::DECIMAL(24, 2) AS ads_spend,
           sum(COLUMNS(['clicks', 'impressions']))::BIGINT
    FROM ad_reports GROUP BY ALL
)
SELECT id, user_id, order_date, marketplace, sku, quantity, price,
       (quantity * price::DECIMAL(24, 2))::DECIMAL(24, 2) AS revenue, cogs, fba_fee, amazon_fee_percent,
       (revenue * ifnull(amazon_fee_percent, 0.0) * 0.01)::DECIMAL(28, 6) AS amazon_fee,
       ads_spend, clicks, impressions,
       (revenue - quantity * (ifnull(cogs, 0) + ifnull(fba_fee, 0))::DECIMAL(24, 2) - amazon_fee
        - ifnull(ads_spend, 0))::DECIMAL(28, 6) AS row_profit,
       row_profit / nullif(revenue, 0) AS row_margin, currency_code
FROM numbered
LEFT JOIN charges USING (user_id, marketplace, sku, order_date, turn)
LEFT JOIN unit_costs USING (user_id, marketplace, sku)
