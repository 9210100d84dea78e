-- uses: workspace_candidates
WITH options AS (
    SELECT user_id, marketplace, sku,
           {kind: candidate_type, price: candidate_price, revenue: expected_daily_revenue,
            profit: expected_daily_profit, spend: expected_daily_ads_spend} AS choice,
           max(expected_daily_revenue) OVER product - expected_daily_revenue AS revenue_gap,
           ifnull(max(expected_daily_profit) OVER product - expected_daily_profit, 0) AS profit_gap
    FROM workspace_candidates
    WINDOW product AS (PARTITION BY user_id, marketplace, sku)
), winners AS (
    SELECT user_id, marketplace, sku, min(choice) FILTER (revenue_gap <= 1e-6) AS r,
           min(choice) FILTER (profit_gap <= 1e-6) AS p
    FROM options GROUP BY ALL
)
SELECT user_id, marketplace, sku, r.price AS best_revenue_price, r.revenue AS best_revenue_per_day,
       r.profit AS best_revenue_profit_per_day, r.spend AS best_revenue_ads_spend_per_day,
       r.kind AS best_revenue_candidate_type, p.price AS best_profit_price, p.profit AS best_profit_per_day,
       p.revenue AS best_profit_revenue_per_day, p.spend AS best_profit_ads_spend_per_day,
       p.kind AS best_profit_candidate_type
FROM winners
