-- uses: main_prices, month_ends
WITH cutoff AS (FROM month_ends WHERE back = 1),
training AS (FROM order_lines WHERE order_date <= (SELECT today FROM cutoff)),
trained AS (
    WITH calendar AS (FROM cutoff), order_lines AS (FROM training)
    FROM (${demand_curves}) JOIN (${sku_sales_metrics}) USING (user_id, marketplace, sku)
), errors AS (
    SELECT user_id, marketplace, sku, demand_slope, demand_intercept, count(*) AS test_days,
           avg(abs(units - greatest(0, demand_intercept + demand_slope * price))) AS model_error,
           avg(abs(units - units_sold / days_with_data)) AS flat_error
    FROM trained JOIN main_prices USING (user_id, marketplace, sku)
    WHERE order_date > (SELECT today FROM cutoff) GROUP BY ALL
)
SELECT *, model_error < flat_error - 1e-6 AS model_wins FROM errors
