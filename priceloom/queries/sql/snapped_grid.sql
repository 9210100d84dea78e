-- The grid of each row of the enclosing statement's "bands". The 1e-9 sends exact halves up.
WITH spaced AS (
    SELECT *, unnest(range(1, modeled_candidate_count + 1)) / (modeled_candidate_count + 1) AS along,
           min_modeling_price::DOUBLE AS lo, max_modeling_price::DOUBLE AS hi
    FROM bands
), stepped AS (
    SELECT *, CASE direction WHEN 'up' THEN hi * (1 + along / 10) WHEN 'down' THEN lo * (0.9 + along / 10)
                             ELSE lo + (hi - lo) * along END AS point
    FROM spaced
)
SELECT DISTINCT user_id, marketplace, sku,
       (floor(point / price_step + 0.5 + 1e-9)::INT * price_step::DECIMAL(24, 5))::DECIMAL(12, 2) AS candidate_price,
       direction
FROM stepped WHERE candidate_price > 0
