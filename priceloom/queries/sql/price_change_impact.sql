-- uses: main_prices
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, marketplace, sku ORDER BY order_date)
              - row_number() OVER (PARTITION BY user_id, marketplace, sku, price ORDER BY order_date) AS run
    FROM main_prices
), spells AS (
    SELECT user_id, marketplace, sku, min(order_date) AS start_date, max(order_date) AS end_date, price,
           count(*) AS selling_days, sum(units)::BIGINT AS units, avg(units) AS units_per_day
    FROM runs GROUP BY user_id, marketplace, sku, price, run
)
SELECT *, lag(price) OVER product AS previous_price, lag(units_per_day) OVER product AS previous_units_per_day,
       if(previous_units_per_day > 0,
          (units_per_day / previous_units_per_day - 1) * previous_price / (price - previous_price), NULL) AS elasticity
FROM spells
WINDOW product AS (PARTITION BY user_id, marketplace, sku ORDER BY start_date)
