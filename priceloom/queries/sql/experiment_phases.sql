-- uses: order_economics, daily_ads
-- Each experiment's own days (shift 0) and equally many before them (shift 1).
WITH trials AS (
    SELECT id AS experiment_id, user_id, marketplace, sku, goal, tested_price,
           timezone('UTC', started_at)::DATE AS opened,
           greatest(0, ifnull(timezone('UTC', ended_at)::DATE, (SELECT today FROM calendar) + 1) - opened)::INT AS days,
           unnest([0, 1]) AS shift
    FROM optimization_experiments
), sold AS (
    SELECT experiment_id, shift, count(*) AS n, sum(quantity) AS quantity, sum(revenue) AS takings,
           sum(profit_before_ads) AS margin, bool_or(price < tested_price) AS undercut,
           sum(if(price = tested_price, quantity, 0)) AS as_tested
    FROM trials JOIN order_economics USING (user_id, marketplace, sku)
    WHERE order_date - opened + shift * days BETWEEN 0 AND days - 1 GROUP BY ALL
), spent AS (
    SELECT experiment_id, shift, sum(ads_spend) AS spend
    FROM trials JOIN daily_ads USING (user_id, marketplace, sku)
    WHERE order_date - opened + shift * days BETWEEN 0 AND days - 1 GROUP BY ALL
)
SELECT trials.*, ifnull(n, 0) AS orders, ifnull(quantity, 0)::BIGINT AS units,
       ifnull(takings, 0)::DECIMAL(24, 2) AS revenue, ifnull(spend, 0)::DECIMAL(24, 2) AS ads_spend,
       if(has_complete_costs, ifnull(margin, 0) - ads_spend, NULL)::DECIMAL(28, 6) AS profit,
       undercut IS TRUE AS discount_contaminated, as_tested / nullif(quantity, 0) AS validity_score
FROM trials
LEFT JOIN sold USING (experiment_id, shift)
LEFT JOIN spent USING (experiment_id, shift)
LEFT JOIN unit_costs USING (user_id, marketplace, sku)
