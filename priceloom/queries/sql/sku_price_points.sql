-- uses: price_point_stats
SELECT *,
       least(greatest(1 - stddev_daily_units_at_price / nullif(avg_daily_units_at_price, 0), 0), 1)
           AS confidence_per_price,
       units_at_price > 20 AND round(confidence_per_price, 12) >= 0.5 AS is_effective_price_point,
       is_effective_price_point AND units_share >= 0.05 AS is_modeling_price_point
FROM price_point_stats
