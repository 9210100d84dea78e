-- uses: demand_curves
WITH bands AS (
    SELECT *, CASE best_observed_price WHEN max_modeling_price THEN 'up' WHEN min_modeling_price THEN 'down'
                                       ELSE 'inside' END AS direction
    FROM demand_curves
)
SELECT * FROM (${snapped_grid})
