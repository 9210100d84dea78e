-- uses: sku_sales_metrics, sku_price_points
WITH flagged AS (
    SELECT user_id, marketplace, sku, count(*) FILTER (is_effective_price_point) AS effective_price_points,
           count(*) FILTER (is_modeling_price_point) AS modeling_price_points
    FROM sku_sales_metrics LEFT JOIN sku_price_points USING (user_id, marketplace, sku)
    GROUP BY ALL
)
SELECT *, 100 * (max_price - min_price) / nullif(avg_unit_price, 0) AS price_range_pct,
       least(greatest(effective_price_points, 1), 5)::INT AS pricing_activity_score,
       ['Very Low', 'Low', 'Medium', 'High', 'Very High'][pricing_activity_score] AS pricing_activity_label,
       [0, 0, 40, 70, 90, 100][least(modeling_price_points, 5) + 1] AS modeling_points_score,
       least(100, 100 * days_with_data / 60) AS days_score, least(100, units_sold / 3) AS volume_score,
       (3 * modeling_points_score + days_score + volume_score) / 5 AS pricing_evidence_score,
       [0.5, 0.5, 0.7, 0.85, 1, 1][least(modeling_price_points, 5) + 1]::DOUBLE AS benchmark_confidence,
       days_with_data >= 30 AND units_sold >= 40 AS qualified,
       ['Insufficient', 'Low', 'Medium', 'High'][
           least(greatest(floor(round(pricing_evidence_score, 9) / 20), 1), 4)::INT] AS pricing_evidence_label
FROM sku_sales_metrics JOIN flagged USING (user_id, marketplace, sku)
