-- uses: past_sales
SELECT trial.id AS experiment_id, trial.user_id, trial.marketplace, trial.sku, tested_price,
       count(line.id) AS orders, ifnull(sum(quantity), 0)::BIGINT AS units,
       ifnull(sum(line.revenue), 0)::DECIMAL(24, 2) AS revenue,
       count(*) FILTER (price < tested_price) AS discounted_lines,
       min(order_date) FILTER (price < tested_price) AS first_discount_date,
       sum(if(price = tested_price, quantity, 0)) / nullif(sum(quantity), 0) AS validity_score
FROM optimization_experiments trial
LEFT JOIN past_sales line
    ON line.user_id = trial.user_id AND line.marketplace = trial.marketplace AND line.sku = trial.sku
    AND order_date >= timezone('UTC', started_at)::DATE
WHERE status = 'running' AND ended_at IS NULL GROUP BY ALL
