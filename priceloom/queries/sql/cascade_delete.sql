WITH gone_plans AS (SELECT id FROM optimization_plans WHERE id IN (SELECT plan_id FROM plan_deletions)),
gone_items AS (
    SELECT id FROM optimization_plan_items
    WHERE id IN (SELECT plan_item_id FROM plan_deletions) OR plan_id IN (FROM gone_plans)
), gone_advice AS (
    SELECT id FROM optimization_recommendations
    WHERE id IN (SELECT recommendation_id FROM plan_deletions) OR plan_item_id IN (FROM gone_items)
)
SELECT 'optimization_experiments' AS table_name, id::VARCHAR AS id,
       if(recommendation_id IN (FROM gone_advice), NULL, recommendation_id) AS recommendation_id,
       (recommendation_id IN (FROM gone_advice)) IS TRUE AS link_cleared
FROM optimization_experiments WHERE (plan_item_id IN (FROM gone_items)) IS NOT TRUE
UNION ALL SELECT 'optimization_plans', id, NULL, false FROM optimization_plans ANTI JOIN gone_plans USING (id)
UNION ALL SELECT 'optimization_plan_items', id, NULL, false
          FROM optimization_plan_items ANTI JOIN gone_items USING (id)
UNION ALL SELECT 'optimization_recommendations', id::VARCHAR, NULL, false
          FROM optimization_recommendations ANTI JOIN gone_advice USING (id)
