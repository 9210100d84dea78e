-- Each seller is copied once for every day, with the lines dated up to then, and each copy is advised on its own.
WITH known AS (
    SELECT order_lines.* REPLACE (concat(order_date + later::INT, user_id) AS user_id)
    FROM order_lines, calendar, unnest(generate_series(0, today - order_date)) days (later)
    WHERE user_id IS NOT NULL
),
advice AS (
    SELECT * REPLACE (user_id[11:] AS user_id), user_id[:10]::DATE AS advised_on
    FROM (WITH order_lines AS (FROM known) FROM (${best_revenue_price}))
),
runs AS (
    SELECT *, advised_on - row_number() OVER same_price::INT AS run FROM advice
    WINDOW same_price AS (PARTITION BY user_id, marketplace, sku, best_revenue_price ORDER BY advised_on)
),
spells AS (
    SELECT user_id, marketplace, sku, min(advised_on) AS valid_from, max(advised_on) AS valid_to, best_revenue_price,
           arg_min(demand_slope, advised_on) AS demand_slope,
           arg_min(best_modeled_revenue_60d, advised_on) AS best_modeled_revenue_60d
    FROM runs GROUP BY user_id, marketplace, sku, best_revenue_price, run
)
SELECT spells.*, next_price,
       CASE WHEN valid_to = (SELECT today FROM calendar) THEN 'current'
            WHEN next_price IS NOT NULL THEN 'replaced' ELSE 'withdrawn' END AS outcome
FROM spells
LEFT JOIN (SELECT user_id, marketplace, sku, advised_on - 1 AS valid_to, best_revenue_price AS next_price FROM advice)
USING (user_id, marketplace, sku, valid_to)
