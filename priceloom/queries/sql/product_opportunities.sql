-- uses: profit_opportunities
SELECT user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, currency_code,
       current_revenue_60d, revenue_opportunity_60d, after_ads.* EXCLUDE (user_id, marketplace, sku),
       pricing_activity_label, pricing_evidence_score, pricing_evidence_label
FROM revenue_opportunities
JOIN (SELECT user_id, marketplace, sku, current_profit_60d, profit_opportunity_60d, has_complete_cost_data
      FROM profit_opportunities) after_ads USING (user_id, marketplace, sku)
