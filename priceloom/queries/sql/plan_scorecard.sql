-- uses: recommendation_outcomes, experiment_uplift, experiment_results
WITH advice AS (
    SELECT plan_item_id, adopted_on
    FROM recommendation_outcomes JOIN optimization_recommendations ON id = recommendation_id
),
trials AS (
    SELECT DISTINCT ON (plan_item_id) plan_item_id, goal_met, revenue_uplift, profit_uplift,
           results.discount_contaminated
    FROM experiment_uplift JOIN experiment_results results USING (experiment_id)
    JOIN optimization_experiments ON id = experiment_id
    WHERE status = 'completed' ORDER BY started_at DESC, id DESC
)
SELECT plan.id AS plan_id, item.marketplace, plan.user_id, plan.status, count(item.id) AS items,
       count(*) FILTER (item.id IN (SELECT plan_item_id FROM advice)) AS advised_items,
       count(*) FILTER (item.id IN (SELECT plan_item_id FROM advice WHERE adopted_on IS NOT NULL)) AS adopted_items,
       count(trials.plan_item_id) AS tested_items, count(*) FILTER (goal_met) AS successful_items,
       count(*) FILTER (discount_contaminated) AS contaminated_items,
       sum(revenue_uplift)::DECIMAL(24, 2) AS revenue_uplift, sum(profit_uplift)::DECIMAL(28, 6) AS profit_uplift
FROM optimization_plans plan
LEFT JOIN optimization_plan_items item ON item.plan_id = plan.id
LEFT JOIN trials ON trials.plan_item_id = item.id
GROUP BY plan.id, item.marketplace, plan.user_id, plan.status
