-- uses: price_insights
WITH points AS (
    SELECT *, max(revenue_per_day) OVER product - revenue_per_day AS revenue_gap,
           ifnull(max(profit_per_day) OVER product - profit_per_day, 0) AS profit_gap
    FROM price_insights WHERE is_modeling_price_point
    WINDOW product AS (PARTITION BY user_id, marketplace, sku)
)
SELECT user_id, marketplace, sku, count(*) AS modeling_price_points,
       least(2 * count(*) + 1, 9)::INT AS modeled_candidate_count,
       min(price) AS min_modeling_price, max(price) AS max_modeling_price,
       max(price) FILTER (revenue_gap <= 1e-6) AS best_observed_revenue_price,
       max(price) FILTER (profit_gap <= 1e-6) AS best_observed_profit_price,
       greatest((min(price) + max(price)) / 200, 0.1) AS price_step,
       covar_pop(avg_daily_units, price) / var_pop(price) AS demand_slope,
       avg(avg_daily_units) - demand_slope * avg(price) AS demand_intercept,
       covar_pop(profit_per_day, price) / var_pop(price) AS profit_slope,
       avg(profit_per_day) - profit_slope * avg(price) AS profit_intercept,
       covar_pop(ads_spend_per_day, price) / var_pop(price) AS ads_slope,
       avg(ads_spend_per_day) - ads_slope * avg(price) AS ads_intercept
FROM points GROUP BY user_id, marketplace, sku HAVING count(*) >= 2
