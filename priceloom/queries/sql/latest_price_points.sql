-- uses: month_ends
FROM (
    (WITH calendar AS (FROM month_ends WHERE back = 2) FROM (${price_point_batch}))
    UNION ALL (WITH calendar AS (FROM month_ends WHERE back = 1) FROM (${price_point_batch}))
    UNION ALL (${price_point_batch})
)
QUALIFY calculated_at = max(calculated_at) OVER (PARTITION BY user_id, marketplace, sku)
