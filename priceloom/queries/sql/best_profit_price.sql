-- uses: candidate_profits
WITH tied AS (
    FROM candidate_profits
    QUALIFY (max(profit) OVER (PARTITION BY user_id, marketplace, sku) - profit > 1e-6) IS NOT TRUE
)
SELECT DISTINCT ON (user_id, marketplace, sku) user_id, marketplace, sku,
       candidate_type AS best_profit_candidate_type, candidate_price AS best_profit_price,
       expected_units_60d AS best_profit_expected_units_60d, expected_revenue_60d AS best_profit_modeled_revenue_60d,
       profit AS best_modeled_profit_60d
FROM tied ORDER BY candidate_type, candidate_price
