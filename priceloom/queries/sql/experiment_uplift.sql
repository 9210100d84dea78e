-- uses: experiment_phases
WITH trial AS (FROM experiment_phases WHERE shift = 0 AND days > 0),
shared AS (
    SELECT trial.experiment_id, count(*) - 1 AS overlapping
    FROM trial JOIN trial other USING (user_id, marketplace, sku)
    WHERE other.opened < trial.opened + trial.days AND trial.opened < other.opened + other.days GROUP BY ALL
)
SELECT experiment_id, user_id, marketplace, sku, goal, days, base.units AS baseline_units,
       base.revenue AS baseline_revenue, base.profit AS baseline_profit, trial.units - base.units AS units_uplift,
       (trial.revenue - base.revenue)::DECIMAL(24, 2) AS revenue_uplift,
       (trial.profit - base.profit)::DECIMAL(28, 6) AS profit_uplift, overlapping,
       CASE goal WHEN 'revenue' THEN revenue_uplift WHEN 'profit' THEN profit_uplift END > 0 AS goal_met
FROM trial
JOIN (FROM experiment_phases WHERE shift = 1) base USING (experiment_id, user_id, marketplace, sku, goal, days)
JOIN shared USING (experiment_id)
