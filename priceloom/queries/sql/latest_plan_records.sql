WITH advice AS (
    SELECT id, user_id, marketplace, sku, status, recommended_price AS price, created_at AS record_time
    FROM optimization_recommendations
), trials AS (SELECT id, user_id, marketplace, sku, status, tested_price, started_at FROM optimization_experiments)
FROM (
    SELECT 'recommendation' AS scope, * FROM advice
    UNION ALL SELECT 'new_recommendation', * FROM advice WHERE status = 'new'
    UNION ALL SELECT 'experiment', * FROM trials
    UNION ALL SELECT 'running_experiment', * FROM trials WHERE status = 'running'
)
QUALIFY rank() OVER (PARTITION BY scope, user_id, marketplace, sku ORDER BY record_time DESC) = 1
