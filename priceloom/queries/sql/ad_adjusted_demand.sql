-- uses: allocate_ads
WITH days AS (
    SELECT user_id, marketplace, sku, order_date, sum(units) AS y, sum(revenue) / sum(units) AS p,
           any_value(daily_ads_spend)::DOUBLE AS s
    FROM allocate_ads GROUP BY ALL HAVING sum(units) > 0 AND sum(revenue) > 0
), fits AS (
    -- Spend is first cleared of what price explains, which leaves two simple regressions.
    SELECT user_id, marketplace, sku, count(*) AS observations,
           if(least(var_pop(p), var_pop(s)) >= 1e-9 AND corr(p, s) ** 2 <= 0.9999,
              var_pop(s) * (1 - corr(p, s) ** 2), NULL) AS unexplained,
           (covar_pop(y, s) - regr_slope(s, p) * covar_pop(y, p)) / unexplained AS spend_effect,
           regr_slope(y, p) - spend_effect * regr_slope(s, p) AS price_effect,
           avg(y) - price_effect * avg(p) - spend_effect * avg(s) AS intercept,
           corr(y, p) ** 2 + spend_effect ** 2 * unexplained / nullif(var_pop(y), 0) AS r_squared
    FROM days GROUP BY user_id, marketplace, sku
)
SELECT user_id, marketplace, sku, observations, intercept, price_effect, spend_effect, r_squared
FROM fits WHERE observations >= 30
