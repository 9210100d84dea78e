-- uses: past_sales
WITH advice AS (
    SELECT id AS recommendation_id, user_id, marketplace, sku, recommended_price, expected_revenue_60d,
           timezone('UTC', created_at)::DATE AS issued,
           least(60, greatest(0, (SELECT today FROM calendar) - issued))::INT AS days_observed
    FROM optimization_recommendations WHERE recommended_price IS NOT NULL
), followed AS (
    SELECT recommendation_id, min(order_date) FILTER (price = recommended_price) AS adopted_on,
           sum(quantity) AS sold, sum(quantity) FILTER (price = recommended_price) AS as_advised,
           sum(revenue) AS takings
    FROM advice JOIN past_sales USING (user_id, marketplace, sku)
    WHERE order_date - issued BETWEEN 1 AND 60 GROUP BY ALL
)
SELECT advice.* EXCLUDE (expected_revenue_60d, issued), adopted_on, ifnull(sold, 0)::BIGINT AS units,
       ifnull(as_advised, 0)::BIGINT AS units_at_price, ifnull(takings, 0)::DECIMAL(24, 2) AS actual_revenue,
       if(days_observed = 60, actual_revenue - expected_revenue_60d, NULL)::DECIMAL(24, 2) AS revenue_error
FROM advice LEFT JOIN followed USING (recommendation_id)
