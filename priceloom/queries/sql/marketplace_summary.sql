-- uses: product_opportunities
WITH products AS (
    SELECT product_opportunities.*, pricing_activity_score, revenue_opportunity_method AS method,
           scores.pricing_activity_label AS activity, scores.pricing_evidence_label AS evidence
    FROM product_opportunities JOIN revenue_opportunities scores USING (user_id, marketplace, sku)
)
SELECT user_id, max(seller_connection_id) AS seller_connection_id, marketplace,
       max(COLUMNS(['marketplace_id', 'currency_code'])), count(*) AS qualified_skus,
       sum(current_revenue_60d)::DECIMAL(24, 2) AS qualified_revenue_60d,
       ifnull(sum(current_profit_60d), 0)::DECIMAL(28, 6) AS qualified_profit_60d,
       avg(pricing_activity_score)::DECIMAL(30, 10)::DECIMAL(18, 2) AS avg_pricing_activity_score,
       avg(pricing_evidence_score)::DECIMAL(30, 10)::DECIMAL(18, 2) AS avg_pricing_evidence_score,
       count_if(activity = 'Very Low')::BIGINT AS very_low_activity_skus,
       count_if(activity = 'Low')::BIGINT AS low_activity_skus,
       count_if(activity = 'Medium')::BIGINT AS medium_activity_skus,
       count_if(activity = 'High')::BIGINT AS high_activity_skus,
       count_if(evidence = 'Insufficient')::BIGINT AS insufficient_evidence_skus,
       count_if(evidence = 'Low')::BIGINT AS low_evidence_skus,
       count_if(evidence = 'Medium')::BIGINT AS medium_evidence_skus,
       count_if(evidence = 'High')::BIGINT AS high_evidence_skus,
       sum(revenue_opportunity_60d) AS revenue_opportunity_60d,
       ifnull(sum(profit_opportunity_60d), 0) AS profit_opportunity_60d,
       count_if(revenue_opportunity_60d > 1e-6)::BIGINT AS opportunity_skus,
       count_if(method = 'model_based')::BIGINT AS model_based_skus,
       qualified_skus - model_based_skus AS benchmark_skus,
       count_if(has_complete_cost_data)::BIGINT AS products_with_costs,
       qualified_skus - products_with_costs AS products_missing_costs
FROM products GROUP BY user_id, marketplace
