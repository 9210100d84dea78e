-- uses: price_candidates
WITH tied AS (
    FROM price_candidates
    QUALIFY max(expected_revenue_60d) OVER (PARTITION BY user_id, marketplace, sku) - expected_revenue_60d <= 1e-6
)
SELECT DISTINCT ON (user_id, marketplace, sku) user_id, marketplace, sku,
       candidate_type AS best_revenue_candidate_type, candidate_price AS best_revenue_price,
       expected_units_60d AS best_revenue_expected_units_60d, expected_revenue_60d AS best_modeled_revenue_60d,
       demand_slope, min_modeling_price, max_modeling_price
FROM tied ORDER BY candidate_type, candidate_price
