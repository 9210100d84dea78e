-- uses: best_revenue_price
SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code, days_with_data, units_sold,
       revenue AS current_revenue_60d, profit AS current_profit_60d, raw_unique_prices,
       COLUMNS('_price_points|^pricing_activity|_score'), pricing_evidence_label, benchmark_confidence,
       best.* EXCLUDE (user_id, marketplace, sku),
       if(best.sku IS NULL, 'benchmark_25pct', 'model_based') AS revenue_opportunity_method,
       if(best.sku IS NULL, revenue / 4, greatest(best_modeled_revenue_60d - revenue, 0))
           AS raw_revenue_opportunity_60d,
       if(best.sku IS NULL, benchmark_confidence, 1) * raw_revenue_opportunity_60d AS revenue_opportunity_60d,
       if(best.sku IS NULL, 'benchmark_estimate', 'model_based') AS revenue_opportunity_status
FROM dashboard_products LEFT JOIN best_revenue_price best USING (user_id, marketplace, sku)
