-- uses: order_economics, daily_ads
WITH ends AS (
    SELECT user_id, marketplace, least(max(order_date), (FROM calendar)) AS period_end
    FROM valid_orders WHERE order_date IS NOT NULL GROUP BY user_id, marketplace
), events AS (
    SELECT *, period_end - order_date < 60 AS latest FROM (
        SELECT user_id, marketplace, sku, order_date, quantity, revenue, profit_before_ads AS margin
        FROM order_economics
        UNION ALL BY NAME SELECT user_id, marketplace, sku, order_date, ads_spend FROM daily_ads
    ) JOIN ends USING (user_id, marketplace) WHERE period_end - order_date BETWEEN 0 AND 119
), totals AS (
    SELECT user_id, marketplace, sku,
           ifnull(sum(quantity) FILTER (NOT latest), 0)::BIGINT AS units_before,
           ifnull(sum(quantity) FILTER (latest), 0)::BIGINT AS units_now,
           ifnull(sum(revenue) FILTER (NOT latest), 0)::DECIMAL(24, 2) AS revenue_before,
           ifnull(sum(revenue) FILTER (latest), 0)::DECIMAL(24, 2) AS revenue_now,
           ifnull(sum(ads_spend) FILTER (NOT latest), 0)::DECIMAL(24, 2) AS ads_spend_before,
           ifnull(sum(ads_spend) FILTER (latest), 0)::DECIMAL(24, 2) AS ads_spend_now,
           ifnull(sum(margin) FILTER (NOT latest), 0) AS margin_before,
           ifnull(sum(margin) FILTER (latest), 0) AS margin_now
    FROM events GROUP BY ALL
)
SELECT totals.* EXCLUDE (margin_before, margin_now),
       if(has_complete_costs, margin_before - ads_spend_before, NULL)::DECIMAL(28, 6) AS profit_before,
       if(has_complete_costs, margin_now - ads_spend_now, NULL)::DECIMAL(28, 6) AS profit_now,
       CASE WHEN has_complete_costs AND units_before > 0 AND units_now > 0
                THEN (revenue_now - units_now * (revenue_before / units_before)) * (1 - amazon_fee_percent / 100)
            WHEN has_complete_costs THEN 0 END AS price_effect,
       (profit_now - profit_before - ads_spend_before + ads_spend_now) - price_effect AS volume_effect,
       (ads_spend_before - ads_spend_now)::DECIMAL(24, 2) AS ads_effect
FROM totals LEFT JOIN unit_costs USING (user_id, marketplace, sku)
